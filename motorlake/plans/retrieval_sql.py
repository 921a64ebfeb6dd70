"""DuckDB SQL for document rendering, chunking, exact search and answers, over views named after the input tables."""

from motorlake.plans.dimensions_sql import DIM_POLICY
from motorlake.plans.insights_sql import WHITE_SPACE

RENDER_POLICY_DOCUMENTS = f"""
SELECT policy_number, printf(
    'Policy %d was bound on %s in state %s. Its combined single limit is %s, its deductible %s and its umbrella '
    || 'limit %s. The annual premium is %s. It covers car %d for customer %d.',
    policy_number, policy_bind_date::VARCHAR, coalesce(policy_state, 'unknown'), policy_csl,
    coalesce(policy_deductable::VARCHAR, 'unknown'), coalesce(umbrella_limit::VARCHAR, 'unknown'),
    policy_annual_premium::DECIMAL(38, 2)::VARCHAR, car_id, customer_id
) AS document
FROM ({DIM_POLICY})
"""

CHUNK_DOCUMENTS = f"""
SELECT doc_id, ((n - 1) // 200)::INT AS chunk_no, string_agg(word, ' ' ORDER BY n) AS chunk, count(*)::INT AS word_count
FROM (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n
    FROM (SELECT doc_id, [w FOR w IN regexp_split_to_array(text, '{WHITE_SPACE}+') IF w <> ''] AS words FROM documents)
)
GROUP BY ALL
"""

VALID_EMBEDDING_FILTER = (
    "len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32"
)

NEAREST_CHUNKS = f"""
SELECT question_id,
    (row_number() OVER (PARTITION BY question_id ORDER BY distance, policy_number, chunk_no))::INT AS hit_rank,
    policy_number, chunk_no, distance
FROM (SELECT question_id, embedding::DOUBLE[] AS asked FROM policy_questions WHERE {VALID_EMBEDDING_FILTER}), LATERAL (
    SELECT policy_number, chunk_no, list_sum([(x[1] - x[2]) ** 2 FOR x IN list_zip(asked, embedding)]) AS distance
    FROM policy_chunks WHERE {VALID_EMBEDDING_FILTER}
    ORDER BY distance, policy_number, chunk_no LIMIT 5
)
"""

ANSWER_QUESTIONS = f"""
WITH hits AS (
    SELECT *, hit_rank = min(hit_rank) OVER (PARTITION BY question_id, policy_number) AS first_of_policy
    FROM ({NEAREST_CHUNKS}) JOIN policy_chunks USING (policy_number, chunk_no)
)
SELECT question_id, question, count(*)::INT AS hit_count,
    string_agg(policy_number::VARCHAR, ',' ORDER BY hit_rank) FILTER (first_of_policy) AS source_policies,
    printf(
        'Answer based on policies [%s]: %s...',
        replace(source_policies, ',', ', '), left(string_agg(chunk, e'\\n\\n' ORDER BY hit_rank), 200)
    ) AS answer,
    1 / (1 + avg(distance)) AS confidence_score
FROM hits JOIN policy_questions USING (question_id)
GROUP BY question_id, question
"""

QUESTION_HISTORY_REPORT = f"""
SELECT coalesce(trim(regexp_replace(lower(question), '{WHITE_SPACE}+', ' ', 'g'), ' '), '') AS question_text,
    count(*) AS times_asked, count(DISTINCT answer) AS answer_count,
    array_to_string(list_sort(list_distinct(flatten(list(string_split(source_policies, ',')::BIGINT[])))), ',')
        AS cited_policies,
    min(confidence_score) AS min_confidence, avg(confidence_score) AS avg_confidence,
    count(*) FILTER (confidence_score < 0.8) AS low_confidence_count
FROM ({ANSWER_QUESTIONS})
GROUP BY question_text
"""

POLICY_QUESTION_FIGURES = rf"""
WITH asked AS (
    SELECT question_id,
        nullif(regexp_extract(question, '(?i)policy (?:number )?(\d+)', 1), '') AS number,
        nullif(upper(regexp_extract(question, '\(([A-Za-z][A-Za-z])\)', 1)), '') AS state,
        nullif(regexp_extract(question, '\d+/\d+'), '') AS csl,
        nullif(replace(regexp_extract(question, '(?i)(\d(?:,?\d)*) deductible', 1), ',', ''), '') AS deductible
    FROM policy_questions WHERE question NOT SIMILAR TO '{WHITE_SPACE}*'
)
SELECT question_id, try_cast(number AS BIGINT) AS policy_number, state AS policy_state, csl AS policy_csl,
    try_cast(deductible AS BIGINT) AS policy_deductable, figures.*
FROM asked, LATERAL (
    SELECT count(*) AS policy_count, avg(policy_annual_premium) AS avg_premium,
        min(policy_annual_premium) AS min_premium, max(policy_annual_premium) AS max_premium
    FROM ({DIM_POLICY})
    WHERE (number ISNULL OR try_cast(number AS BIGINT) = policy_number) AND (state ISNULL OR state = policy_state)
        AND (csl ISNULL OR csl = policy_csl)
        AND (deductible ISNULL OR try_cast(deductible AS BIGINT) = policy_deductable)
) AS figures
"""
