"""Word lists used to distinguish person names from other capitalised words."""

FEMALE, MALE = 1, -1

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        FEMALE,
    ): """Alice Amanda Amy Ana Andrea Angela Anna Barbara Beatriz Camille Carmen
        Caroline Catherine Charlotte Christine Claire Claudia Deborah Diana Elena Elizabeth Emily
        Emma Eva Fatima Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucía Margaret Maria Marie Marta Mary María Melissa Michelle Monika Nancy Nicole
        Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofía Sophie Susan
        Teresa""".split(),
    (
        "latin",
        MALE,
    ): """Adam Ahmed Alejandro Ali Andreas Andrew Anthony Antonio Brian Carlos Charles
        Christopher Daniel David Diego Edward Eric Fernando Francisco François George Giovanni Hans
        Henry Jacques James Jason Javier John Jonathan Jorge Joseph José Juan Jürgen Kevin Klaus
        Luis Manuel Marco Matthew Michael Miguel Mohammed Nicolas Patrick Paul Pedro Peter Pierre
        Rahul Richard Robert Ryan Samuel Stefan Stephen Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        FEMALE,
    ): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", FEMALE): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", MALE): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
FEMALE_GIVEN_ENDINGS = tuple(
    "a ah elle ette ie ine ise lyn beth een ko а я α η".split()
)

# Common surnames that cannot be recognised by their suffix.
SURNAMES = """Brown Chen Davis Garcia García Jones Khan Kim Kumar Lee Li Martin Meyer Miller Moore
    Müller Nguyen Patel Rossi Santos Schmidt Schneider Silva Singh Smith Taylor Wang Williams
    Zhang""".split()
# Surname suffixes mapped to the gender they imply (0 if neutral).
SURNAME_ENDINGS = {
    **dict.fromkeys("ová ova eva ska dóttir ская ова ева ина вна ου".split(), FEMALE),
    **dict.fromkeys("ov ev ский ов ев ин вич οσ ησ ασ".split(), MALE),
    **dict.fromkeys("ski son sen ez mann berg escu enko ić".split(), 0),
}

# Titles mapped to the gender they imply. A trailing full stop, where listed, is required to match.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Mme Mlle Madame Frau Sra. Srta. Señora Doña".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Monsieur Herr Herrn Sr. Señor".split(), MALE),
    **dict.fromkeys("Dr. Dra. Prof. Professor Doctor".split(), 0),
}
INTRODUCTIONS = "my name is|me llamo|je m['’]appelle|ich heiße|mein name ist|меня зовут"
PARTICLES = "al bin da de del della der di dos du la las le los van von".split()

# Context cues that directly precede or follow a person name.
PERSON_PREFIX_CUES = """according to|asked|author|by|colleague|contact|daughter|dear|director|friend
    |hello|hi|husband|met|patient|president|regards|said|senator|signed|sincerely|thanks|told|wife
    |dijo|estimad[oa]|según|cher|chère|selon|laut|liebe|lieber|sagte"""
PERSON_SUFFIX_CUES = """added|aged|asked|died|explained|replied|said|says|signed|spoke|told|was born|who
    |writes|wrote|dijo|escribió|firmó|nació|a dit|a écrit|sagte|schrieb|сказала?|написала?"""
ARTICLES = """a an the this our el la los las le les un une
    das dem den der des die ein eine im""".split()
PLACE_PREPOSITIONS = "at in near en à dans nach в".split()

# Words that are capitalised only at the start of a sentence or heading.
FUNCTION_WORDS = """about after all also although and are as ask because before both but call can
    dear did do for from had has have he hello her here hi his how however i if is it its last later
    meet my no not now of on or please see she since so thank thanks that their then there these
    they to today tomorrow was we were what when where which while who why with yes yesterday you
    your ayer con hoy para pero por según avec et mais pour aber mit und вчера""".split()
# Words that indicate a place, organisation, creative work or date rather than a person.
NON_PERSON_WORDS = (
    """academy agency airport america association avenue award bank bay beach boulevard
    bridge cape center centre church city club college commons company corp corporation council
    county court cup day department east fort foundation friday gmbh group gulf hospital hotel house
    inc institute international island islands kingdom lake las league library licence license llc
    los ltd ministry monday mount museum national new news north ocean office party policy port
    press prize república republic río river road saint san santa saturday school sea service
    society south square st state states station street sunday são thursday times tuesday union
    united universidad university valley war wednesday west world""".split()
)
COMMON_NOUN_ENDINGS = tuple(
    "ción ics ing ity keit heit ment ness schaft sion tion ung".split()
)
