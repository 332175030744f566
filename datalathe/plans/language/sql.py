"""DuckDB reference queries for the language jobs."""


def _tokenize_sql(text_col: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text_col}, '')), '(?:[^[:punct:]\t\n ]|'')+')"


_OCCURRENCES = f"""
SELECT line_no, place, tokens[place] AS word, tokens
FROM (SELECT *, unnest(range(1, len(tokens) + 1)) AS place
      FROM (SELECT line_no, {_tokenize_sql("text")} AS tokens FROM corpus_lines))
"""

VOCABULARY = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, min([line_no, place])) AS word_id, count(*) AS n
FROM ({_OCCURRENCES}) GROUP BY word
"""

QUESTION_ENCODING = f"""
WITH questions AS (SELECT qa_id, {_tokenize_sql("question")} AS tokens FROM qa_passages),
known AS (
    SELECT qa_id, list(word_id ORDER BY place) AS ids, string_agg(word, ' ' ORDER BY place) AS words
    FROM (SELECT qa_id, unnest(tokens) AS word, unnest(range(len(tokens))) AS place FROM questions)
    JOIN ({VOCABULARY}) USING (word) GROUP BY qa_id)
SELECT qa_id, coalesce(ids, []) AS word_ids, (len(tokens) - len(word_ids))::INT AS n_unknown,
       coalesce(words, '') AS decoded
FROM questions LEFT JOIN known USING (qa_id)
"""

NEXT_WORD_EXAMPLES = f"""
WITH encoded AS (SELECT line_no, list(word_id ORDER BY place) AS ids
                 FROM ({_OCCURRENCES}) JOIN ({VOCABULARY}) USING (word) GROUP BY line_no)
SELECT line_no, p::INT AS prefix_length, [0::BIGINT FOR i IN range(longest - p)] || ids[1:p - 1] AS context,
       ids[p] AS label
FROM (SELECT *, unnest(range(2, len(ids) + 1)) AS p, (SELECT max(len(ids)) FROM encoded) AS longest FROM encoded)
"""

_CONTEXTS = f"""
SELECT words::INT AS words, place, word,
       coalesce(array_to_string(tokens[greatest(place - words, 1):place - 1], ' '), '') AS context
FROM ({_OCCURRENCES}), range(3) t(words)
"""

NEXT_WORD_MODEL = f"""
SELECT context, words AS context_words, word AS next_word, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY context) AS probability,
       row_number() OVER (PARTITION BY context ORDER BY count(*) DESC, word_id) = 1 AS is_best
FROM ({_CONTEXTS}) JOIN ({VOCABULARY}) USING (word) WHERE words < place GROUP BY context, words, word, word_id
"""

MODEL_COMPARISON = f"""
SELECT words AS max_context, count(*) AS n_examples, avg(is_best::INT) AS accuracy, avg(-ln(probability)) AS log_loss
FROM ({_CONTEXTS}) c JOIN ({NEXT_WORD_MODEL}) m ON m.context = c.context AND next_word = word
WHERE place > 1 GROUP BY words
"""

GENERATED_TEXT = f"""
WITH RECURSIVE best AS (SELECT context, next_word FROM ({NEXT_WORD_MODEL}) WHERE is_best),
grown AS (
    SELECT DISTINCT tokens[1:2] AS words FROM ({_OCCURRENCES}) WHERE place = 2
    UNION ALL
    SELECT list_append(words, coalesce(two.next_word, one.next_word, (SELECT next_word FROM best WHERE context = '')))
    FROM grown LEFT JOIN best two ON two.context = words[-2] || ' ' || words[-1]
               LEFT JOIN best one ON one.context = words[-1]
    WHERE len(words) < 12)
SELECT array_to_string(words[1:2], ' ') AS seed_text, array_to_string(words, ' ') AS generated
FROM grown WHERE len(words) = 12
"""

TOKEN_POSTERIORS = f"""
WITH used AS (SELECT toxic, text FROM documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1)),
classes AS (SELECT count(*) FILTER (toxic = 1) AS flagged, count(*) FILTER (toxic = 0) AS others FROM used),
held AS (SELECT token, count(*) FILTER (toxic = 1) AS n_flagged, count(*) FILTER (toxic = 0) AS n_other
         FROM (SELECT toxic, unnest(list_distinct({_tokenize_sql("text")})) AS token FROM used) GROUP BY token)
SELECT held.*, flagged / (flagged + others) AS prior, n_flagged / greatest(flagged, 1) AS p_given_flagged,
       n_other / greatest(others, 1) AS p_given_other, n_flagged / (n_flagged + n_other) AS posterior
FROM held, classes
"""
