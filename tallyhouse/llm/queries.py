"""Queries that apply the operators to a data directory's tables and return compact results to compare and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from tallyhouse.dataset import Dataset
from tallyhouse.llm import (
    jaccard,
    main_text,
    packing,
    pieces,
    prefix_trie,
    quality,
    secret_scan,
    substrings,
    top_k,
    toxicity,
    url_filter,
    whitening,
)
from tallyhouse.llm.digests import compute_member_digests
from tallyhouse.llm.expressions import normalise_whitespace
from tallyhouse.llm.frames import checkpoint_and_cleanup

URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def get_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels available for training, excluding the holdout set."""
    return Dataset(spark, data_dir).read("labels").filter(~is_held_out(col("doc_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return per-document counts and a digest of the remaining words."""
    deduplicated = substrings.remove_duplicate_spans(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalise_whitespace(col("text"))).alias("kept_sha256"),
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token sequence a position in a batch within its length bucket."""
    return packing.plan_batches(
        pieces.count_tokens(_read_documents(spark, data_dir), pieces.read_model())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, the supporting evidence, and whether its label was held out."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, get_training_labels(spark, data_dir))
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "terms", "neighbours"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.85 over four-word shingles."""
    return jaccard.cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, similarity=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality measures and verdicts. ``base_failed`` flags documents too short or repetitive for any use."""
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repetitive"])
    ).alias("base_failed")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(_read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_columns, base_failed, "kept", "failed_rules", *quality.RATIOS
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return pieces.round_trip(
        _read_documents(spark, data_dir), pieces.read_model()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts per secret pattern, a digest of those spans, and all spans as ``kind:start:end``.

    A known pattern's span covers the full match, so the span of an assignment starts at its keyword.
    """
    pattern_kinds = [kind for kind, *_ in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        _read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _sha256(format_spans(filter_by_kind(*pattern_kinds))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, with vectors quantised to 1/256."""
    vectors = top_k.quantise_vectors(
        Dataset(spark, data_dir).read("embeddings"), "vec_id", "embedding", scale=256
    )
    return top_k.top_k(
        vectors.filter(col("id") % 50 == 0), vectors, k=5
    ).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``, propagating blocks through canonical links and redirects."""
    pages = Dataset(spark, data_dir).read("pages")
    evaluated = url_filter.apply_url_rules(
        pages,
        url_filter.build_rule_table(spark, URL_RULES),
        url_filter.extract_page_links(pages),
    )
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_through"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = main_text.extract_main_text(
        Dataset(spark, data_dir).read("pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "title"
    )


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the prefix trie, with a digest of the ids of the conversations that end there."""
    nodes, ends = prefix_trie.build_trie(turns, conversations)
    node_key = ["conv_id", "depth"]
    digest = coalesce("sha256", _sha256(lit(""))).alias("ends_sha256")
    report_columns = [
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return nodes.join(
        compute_member_digests(ends, node_key, "member"), node_key, "left"
    ).select(*node_key, *report_columns, digest)


def build_whitening_report(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten each integer ``embedding`` and return one row per ``vec_id`` and component, with fit diagnostics.

    ``deviation`` is the squared distance from the mean times n squared, which is an integer; it is null on 64-bit
    overflow. ``explained`` is the component's explained variance ratio.
    """
    vectors = checkpoint_and_cleanup(vectors.select("vec_id", "embedding"))
    model = whitening.fit_whitening(vectors, components=components)
    n = lit(model.count).cast("long")
    totals = lit(list(model.totals)).cast("array<long>")
    offsets = zip_with(
        "embedding",
        totals,
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        offsets, n - n, lambda acc, offset: try_add(acc, try_multiply(offset, offset))
    )
    whitened = whitening.whiten(vectors.withColumn("deviation", deviation), model)
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), col("at")).alias(
            "explained"
        ),
        lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256)
