"""Test person name detection on synthetic sentences with names hand-labelled in brackets."""

import re

from stemwood.llm.name_lists import GIVEN_NAMES, SURNAMES
from stemwood.llm.person_names import find_names

LABELLED = """
The report was written by [Tobias] [Okafor] and checked twice.
[Wanjiru] [Kamau] said the road to Lake Naivasha was closed.
Yesterday [Oluwaseun] [Adeyemi] flew to Buenos Aires.
Please send the draft to [Marguerite] [Delacroix] before Friday.
[Thaddeus] [Whitlock], 54, runs a bakery in Cedar Rapids.
Our new colleague [Yuki] [Tanabe] starts on Monday.
Best regards, [Ignatius] [Pemberton]
[Bronwyn] [Hallstrom] <bh@example.org> has the keys.
Dr. [Anselm] [Achterberg] left the Royal Botanic Gardens in May.
The prize went to [Leopoldine] van der [Meulen] for her essay.
[Rosalind] K. [Featherstone] teaches at Northfield College.
According to [Casimir] [Wojcik], prices will fall.
[Dashiell] [Montague] walked home alone.
Witnesses saw [Ilse] [Brandvold] leave. [Brandvold] denied it.
I had lunch with [Farouk] on Tuesday.
[Ottoline] [Ravensworth] was born in Port Elizabeth.
[TEODORO] [VILLALOBOS] signed the deed.
The goal was scored by [Emeka] [Nwosu] for Leeds United.
Senator [Cordelia] [Ashby] opposed the Clean Water Act.
[Sigrid] [Halvorsen] and [Matteo] [Brancaccio] share an office.
Según [Xóchitl] [Arreola], el Río Lerma está seco.
El informe lo firmó [Eustaquio] [Benavides] [Oropeza] en San Luis Potosí.
Me llamo [Itzel] [Cuauhtli].
Selon [Maëlle] [Kerbrat], le Conseil Régional se trompe.
Frau [Annegret] [Oberhuber] kauft im Alten Rathaus ein.
Gestern traf [Korbinian] [Zellner] seine Schwester.
Das Werk liefert jedes Jahr Tausende Maschinen aus.
Вчера [Зинаида] [Корнеева] приехала в Нижний Новгород.
We study Machine Learning and Natural Language Processing.
The Golden Gate Bridge spans San Francisco Bay.
Install Python before you open Visual Studio.
She moved from New York to Los Angeles last spring.
Read the Privacy Policy and the Terms Of Service.
Annual Report For The Fiscal Year
Prices at General Motors rose after Black Friday.
This file is under the Apache License and the GNU General Public License.
They hiked in Sierra Nevada and camped near Mono Creek.
WARNING DO NOT OPEN THIS DOOR
The European Central Bank met on Thursday.
Click Save Changes to finish, then save your other changes.
"""


def get_expected_and_detected_starts(line):
    text = re.sub(r"[\[\]]", "", line)
    starts = (match.start() - 2 * i for i, match in enumerate(re.finditer(r"\[", line)))
    return set(starts), {part.start for part in find_names(text, [(0, len(text))])}


def test_precision_and_recall_on_out_of_vocabulary_names():
    known_names = {
        *SURNAMES,
        *(name for names in GIVEN_NAMES.values() for name in names),
    }
    assert known_names.isdisjoint(re.findall(r"\[(\w+)", LABELLED))
    starts_by_line = [
        get_expected_and_detected_starts(line) for line in LABELLED.splitlines()
    ]
    true_positives = sum(
        len(expected & detected) for expected, detected in starts_by_line
    )
    assert true_positives >= 0.8 * sum(len(detected) for _, detected in starts_by_line)
    assert true_positives >= 0.9 * sum(len(expected) for expected, _ in starts_by_line)


def test_ignores_person_name_token_within_place_name():
    text = "Kevin Smith and Francisco Soto live in San Francisco. Smith rows."
    detected = [
        text[part.start : part.end]
        for part in sorted(find_names(text, [(0, len(text))]))
    ]
    assert detected == ["Kevin", "Smith", "Francisco", "Soto", "Smith"]
