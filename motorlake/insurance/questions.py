"""Retrieval-augmented question answering over policies: indexing, vector search and answers with citations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
)

from motorlake.functions.conditions import holds
from motorlake.functions.text import is_not_blank, collapse_whitespace, strip
from motorlake.models import SentenceEncoder, TextModel
from motorlake.operators.documents import embed_text, render_template, split_into_chunks
from motorlake.operators.generation import (
    GenerationRequest,
    generate_text,
    generation_status,
)
from motorlake.operators.neighbours import KnnSearch

POLICY_TEMPLATE = (
    "Policy {policy_number} was bound on {policy_bind_date} in state {policy_state}. "
    "Its combined single limit is {policy_csl}, its deductible {policy_deductable} "
    "and its umbrella limit {umbrella_limit}. "
    "The annual premium is {policy_annual_premium}. "
    "It covers car {car_id} for customer {customer_id}."
)

CHUNK_SEARCH = KnnSearch(
    query_key="question_id", item_keys=("policy_number", "chunk_no"), count=5
)

# Extractive answers need no model: they list the cited policies and quote the start of the context.
EXTRACTIVE_ANSWER_TEMPLATE = "Answer based on policies [%s]: %s..."
MAX_EXCERPT_CHARS = 200

ANSWER_REQUEST = GenerationRequest(
    max_tokens=300,
    temperature=0.3,
    system="You answer questions about motor policies from the passages you are shown, and from nothing else.",
)
PASSAGE_TEMPLATE = "[Policy %d] %s"
ANSWER_PROMPT = """Passages, the most relevant first:

{passages}

- Question: {question}
Answer in a few sentences, and give the policy number behind each statement. The passages are only the closest few, so \
say so if the question asks for a count or an average, or if they do not settle it."""


def policy_documents(policies: DataFrame, template: str = POLICY_TEMPLATE) -> DataFrame:
    """Render each policy as a natural-language ``document``."""
    return render_template(policies, "document", template).select(
        "policy_number", "document"
    )


def build_policy_index(
    policies: DataFrame,
    encoder: SentenceEncoder,
    template: str = POLICY_TEMPLATE,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Split the policy documents into chunks and add an ``embedding`` to each.

    Encoding is the bottleneck, so unchanged chunks reuse their embeddings from ``earlier``, a previous index that must
    have been built with the same encoder.
    """
    chunks = split_into_chunks(
        policy_documents(policies, template), "policy_number", "document"
    ).drop("word_count")
    if earlier is None:
        return embed_text(chunks, "chunk", encoder)
    changed_chunks = embed_text(
        chunks.join(earlier, chunks.columns, "left_anti"), "chunk", encoder
    )
    return earlier.join(chunks, chunks.columns, "left_semi").unionByName(changed_chunks)


def retrieve_context(
    questions: DataFrame, chunks: DataFrame, search: KnnSearch = CHUNK_SEARCH
) -> DataFrame:
    """Return the ranked ``cited`` policies and ``context``, plus a ``confidence_score``, for each question with hits.

    ``passages`` is the context with each chunk prefixed by its policy number, since the chunk text may not include it.
    Both inputs need a valid ``embedding``. Confidence is 1 for exact matches and decreases with mean hit distance.
    """
    hits = search.run(questions, chunks, carry=["chunk"])
    # Each question has at most search.count hits, so the collected list stays small.
    ranked_hits = sort_array(
        collect_list(struct("hit_rank", "policy_number", "chunk", "distance"))
    )
    mean_distance = aggregate(
        "hits.distance", lit(0.0), lambda acc, distance: acc + distance
    ) / size("hits")
    passages = transform(
        "hits",
        lambda hit: format_string(PASSAGE_TEMPLATE, hit.policy_number, hit.chunk),
    )
    return (
        hits.groupBy("question_id")
        .agg(ranked_hits.alias("hits"))
        .join(questions.select("question_id", "question"), "question_id")
        .select(
            "question_id",
            "question",
            size("hits").alias("hit_count"),
            array_distinct("hits.policy_number").cast("array<string>").alias("cited"),
            array_join("hits.chunk", "\n\n").alias("context"),
            array_join(passages, "\n\n").alias("passages"),
            (1 / (1 + mean_distance)).alias("confidence_score"),
        )
    )


def build_extractive_answers(contexts: DataFrame) -> DataFrame:
    """Build answers without a model by citing the retrieved policies and quoting the start of the context."""
    excerpt = substring("context", 1, MAX_EXCERPT_CHARS)
    return contexts.select(
        "question_id",
        "question",
        "hit_count",
        array_join("cited", ",").alias("source_policies"),
        format_string(
            EXTRACTIVE_ANSWER_TEMPLATE, array_join("cited", ", "), excerpt
        ).alias("answer"),
        "confidence_score",
    )


def generate_answers(contexts: DataFrame, model: TextModel) -> DataFrame:
    """Generate an answer to each non-blank question. ``cites_sources`` flags answers that cite a retrieved policy."""
    questions = contexts.filter(is_not_blank(col("question"))).withColumn(
        "source_policies", array_join("cited", ",")
    )
    numbers_in_reply = regexp_extract_all("reply", lit("[0-9]+"), 0)
    return generate_text(
        render_template(questions, "prompt", ANSWER_PROMPT), model, ANSWER_REQUEST
    ).select(
        "question_id",
        "question",
        "hit_count",
        "source_policies",
        "prompt",
        col("reply").alias("answer"),
        holds(arrays_overlap("cited", numbers_in_reply)).alias("cites_sources"),
        "confidence_score",
        lit(model.name).alias("model_name"),
        generation_status(),
    )


def summarize_question_history(
    history: DataFrame, low_confidence_threshold: float
) -> DataFrame:
    """Aggregate frequency, distinct answer count, citations and confidence per question, ignoring case and spacing.

    The history is pre-aggregated by question and answer, so a frequent question is reduced to one row per answer.
    """
    question_text = coalesce(
        collapse_whitespace(strip(lower("question"))), lit("")
    ).alias("question_text")
    confidence = col("confidence_score")
    answer_stats = history.groupBy(question_text, "answer", "source_policies").agg(
        count("*").alias("times"),
        F.min(confidence).alias("least"),
        F.sum(confidence).alias("total"),
        count_if(confidence < low_confidence_threshold).alias("low"),
    )
    cited_policies = flatten(
        collect_set(split("source_policies", ",").cast("array<bigint>"))
    )
    return answer_stats.groupBy("question_text").agg(
        F.sum("times").alias("times_asked"),
        count_distinct("answer").alias("answer_count"),
        array_join(
            sort_array(array_distinct(cited_policies)).cast("array<string>"), ","
        ).alias("cited_policies"),
        F.min("least").alias("min_confidence"),
        (F.sum("total") / F.sum("times")).alias("avg_confidence"),
        F.sum("low").alias("low_confidence_count"),
    )
