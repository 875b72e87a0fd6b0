"""DuckDB reference queries for the jobs in :mod:`rowmill.jobs.sentences` that use saved word vectors."""

from rowmill.jobs.inputs_sql import WORD_OCCURRENCES

_LEXICON = "(SELECT unnest(words) AS word, unnest(vectors) AS vector FROM saved_models WHERE path = 'lexicon')"
_MEAN_EXPRS = ", ".join(
    f"coalesce(sum(vector[{i}]) / count(word), 0)" for i in range(1, 17)
)

SENTENCE_VECTORS_SQL = f"""
SELECT line_id, count(word)::INT AS n_words, count(vector)::INT AS n_known, [{_MEAN_EXPRS}] AS vector
FROM sentence_lines LEFT JOIN {WORD_OCCURRENCES} USING (line_id) LEFT JOIN {_LEXICON} USING (word)
GROUP BY line_id
"""

SAVED_SYNONYMS_SQL = f"""
WITH cosines AS (
    SELECT a.word, b.word AS synonym, list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM {_LEXICON} a JOIN {_LEXICON} b ON a.word <> b.word
    WHERE a.word IN (SELECT word FROM {WORD_OCCURRENCES})
)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY similarity DESC, synonym))::INT AS place, synonym,
       similarity
FROM cosines QUALIFY place <= 5
"""
