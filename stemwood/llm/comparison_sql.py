"""Simple, unoptimized DuckDB reference implementations of selected corpus queries.

They read each table through a view of the same name. Tests use them to verify the query results.
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept,
    sha256(text) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY text)
"""

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[start : start + 12], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 12, 1))
    ]) AS phrase
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start, unnest([
        array_to_string(words[place : place + width - 1], ' ')
        FOR place IN generate_series(1, len(words) - width + 1)
    ]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM stretches JOIN windows USING (phrase)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(totals.items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

LICENSE_NAMES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
named AS (
    SELECT doc_id, len(words) AS n_words, list_filter([
        {{'word': place - 1, 'label': CASE
            WHEN words[place : place + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
            WHEN words[place : place + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[place : place + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[place : place + 1] = ['mit', 'license'] THEN 'mit'
        END}}
        FOR place IN generate_series(1, len(words))
    ], lambda found: found.label IS NOT NULL) AS places
    FROM docs
)
SELECT
    doc_id,
    n_words,
    len(places) AS n_base,
    places[1].word AS first_word,
    places[-1].word AS last_word,
    array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ',') AS base_labels
FROM named
"""

INFILLING_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || sha256('7:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS draws
    FROM documents
),
cut AS (
    SELECT *,
        list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        array_to_string(lines[1 : cuts[1]], '') AS prefix,
        array_to_string(lines[cuts[1] + 1 : cuts[2]], '') AS middle,
        array_to_string(lines[cuts[2] + 1 : n], '') AS suffix,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT
    doc_id,
    n,
    form,
    IF(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    IF(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
