"""DuckDB SQL reference queries for the corpus jobs, over ``documents`` and ``pages``."""

from wildgrid.llm.queries import BLOCKED_HOST_WORDS, BLOCKED_PATHS, SITE_RULES

# Base columns of the licence scan: word positions of exact matches of the four licence families.
LICENSE_NAME_POSITIONS = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
                   translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    labelled AS (
        SELECT doc_id, unnest(range(len(words))) AS place,
               unnest([CASE WHEN words[i:i + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                            WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
                            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
                            WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
                       END FOR i IN range(1, len(words) + 1)]) AS label
        FROM texts)
    SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word,
           max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM texts)
    LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id, n_words"""

LINE_DEDUP = """
    WITH lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
        FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                     generate_subscripts(string_split(text, chr(10)), 1) AS place
              FROM documents)),
    shared AS (
        SELECT bare, true AS is_shared FROM (SELECT DISTINCT bare, source FROM lines)
        WHERE bare != '' GROUP BY bare HAVING count(*) >= 10),
    cleaned AS (
        SELECT doc_id, count(is_shared) AS removed,
               coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_shared IS NULL), '')
                   AS rest
        FROM lines LEFT JOIN shared USING (bare) GROUP BY doc_id)
    SELECT doc_id, rest AS text, length(rest) AS n_chars, coalesce(removed, 0) AS removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)"""

_SITE_RULES = ", ".join(
    f"('{pattern}', '{host}', '/{path}', '{verdict}')"
    for pattern, verdict in SITE_RULES.items()
    for host, _, path in [pattern.partition("/")]
)
_KEYWORD_CHECKS = ", ".join(
    [
        f"if(list_contains(regexp_extract_all(host, '[a-z0-9]+'), '{word}'), '*^{word}^*', NULL)"
        for word in BLOCKED_HOST_WORDS
    ]
    + [
        f"if(path || '/' GLOB '{path}[!A-Za-z0-9]*', '*{path}^', NULL)"
        for path in BLOCKED_PATHS
    ]
)

URL_FILTER = f"""
    WITH located AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    by_site AS (
        SELECT page_id, arg_max(pattern, length(pattern)) AS rule,
               arg_max(ruling, length(pattern)) AS ruling
        FROM located JOIN (VALUES {_SITE_RULES}) rules(pattern, site, section, ruling)
          ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
        GROUP BY page_id),
    by_keyword AS (
        SELECT page_id, first(pattern ORDER BY length(pattern) DESC, pattern DESC) AS keyword
        FROM (SELECT page_id, unnest([{_KEYWORD_CHECKS}]) AS pattern FROM located)
        WHERE pattern IS NOT NULL GROUP BY page_id)
    SELECT page_id, host, path, rule,
           coalesce(ruling, if(keyword IS NULL, 'allow', 'block')) AS verdict,
           if(rule IS NULL, keyword, NULL) AS keyword_rule
    FROM located LEFT JOIN by_site USING (page_id) LEFT JOIN by_keyword USING (page_id)"""

EXACT_DEDUP = r"""
    SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size,
           row_number() OVER best_first = 1 AS kept, text_sha256
    FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
                 sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g'))
                     AS text_sha256
          FROM documents)
    WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)"""
