"""The results of the word jobs, stated in SQL for DuckDB.

DuckDB lowers case letter by letter, so it differs on a dotted capital I and a word-final sigma.
"""

_VOCABULARY_CTES = r"""
tokens AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM documents),
vocabulary AS (SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents FROM tokens GROUP BY word)"""

WORD_FREQUENCIES = f"WITH {_VOCABULARY_CTES} SELECT *, rank() OVER (ORDER BY occurrences DESC) AS position FROM vocabulary"

WORD_LENGTH_PROFILE = f"""
WITH {_VOCABULARY_CTES}
SELECT length(word)::INT AS word_length, sum(occurrences)::BIGINT AS occurrences, count(*) AS distinct_words,
       sum(occurrences) / (SELECT count(*) FROM tokens) AS share,
       first(word ORDER BY occurrences DESC, word) AS commonest_word
FROM vocabulary
GROUP BY word_length"""
