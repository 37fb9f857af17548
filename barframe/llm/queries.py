"""Predefined corpus queries over a directory of Parquet tables. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.llm import (
    chat,
    importance,
    language,
    pii,
    quality_rules,
    sharding,
    toxicity,
)
from barframe.llm.alignment import align_documents, count_links
from barframe.llm.decontamination import find_contamination
from barframe.llm.frames import coalesce_text
from barframe.llm.membership import join_listed
from barframe.llm.minhash import MinHash
from barframe.llm.near_duplicates import find_near_duplicates
from barframe.llm.neighbours import find_nearest_neighbours
from barframe.llm.packing import pack_pieces
from barframe.llm.pii_patterns import RULE_BASED_KINDS
from barframe.llm.sampling import join_sampled_labels
from barframe.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from barframe.scratch import materialize

VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50

# Fine-grained labels that public toxicity datasets provide alongside ``toxic``.
TOXICITY_CATEGORIES = ("obscene", "insult", "threat", "identity_hate", "severe_toxic")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``benchmark``, ``labels``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching items."""
    contamination = find_contamination(
        _load_texts(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the minimal and standard policies."""
    results = quality_rules.apply_policy(_materialize_quality_metrics(spark, data_dir))
    base_failed = ~quality_rules.MINIMAL_POLICY.keeps(F.col("failure_bits"))
    lead_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    other_cols = [name for name in results.columns if name not in lead_cols]
    return results.withColumn("base_failed", base_failed).select(
        *lead_cols, *other_cols
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those recovered by removing it."""
    return quality_rules.compute_ablations(
        _materialize_quality_metrics(spark, data_dir)
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        _load_texts(spark, data_dir),
        get_tokenizer_path(VOCABULARY),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if the shard count grew by one."""
    text_bytes = coalesce_text().cast("binary")
    sizes = _load_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_slots(sharding.assign_shards(sizes, NUM_SHARDS))
    return sharded.withColumn(
        "grown_shard", sharding.compute_shard_id(F.col("doc_id"), NUM_SHARDS + 1)
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text with loss spans, excluding any that are a prefix of another."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles, and flag the one to keep in each cluster."""
    return find_near_duplicates(_load_texts(spark, data_dir), MinHash(shingle_words=2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities, their maximum, and whether it is flagged.

    The classifier chain uses the ``TOXICITY_CATEGORIES`` present in ``labels``, falling back to learned categories,
    and ends with ``toxic``. Label rows missing an id, flag or text are ignored in training, and nothing is flagged
    if there are no labels. See ``score_toxicity`` for how edge cases are handled.
    """
    texts = _load_texts(spark, data_dir)
    labels = table(spark, data_dir, "labels")
    categories = [name for name in TOXICITY_CATEGORIES if name in labels.columns]
    examples = join_sampled_labels(
        texts,
        labels.select("doc_id", *categories, "toxic"),
        "toxic",
        toxicity.SAMPLE_BOUND.rows,
    )
    chain = (
        toxicity.fit_chain(examples, [*categories, "toxic"])
        if categories
        else toxicity.fit_single_label_chain(examples, "toxic")
    )
    return toxicity.score_toxicity(texts, chain).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    docs = _load_texts(spark, data_dir)
    return pii.detect_pii(docs, pii.fit_on_synthetic_spans(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights and resample, using the documents labelled high quality as the target.

    The sampling fraction is the fraction of positive quality labels. If there are no labels, all documents are kept.
    """
    texts = _load_texts(spark, data_dir)
    labels = table(spark, data_dir, "labels")
    target_docs = join_listed(
        texts,
        labels.filter(F.col("quality") == 1).select("doc_id"),
        "doc_id",
        "left_semi",
    )
    fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    weighted = importance.with_log_weights(
        texts, importance.fit_log_ratios(target_docs, texts)
    )
    return importance.resample(weighted.drop("text"), fraction)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )
    docs = table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on each document, returning alignment and link frequency statistics and a group digest."""
    texts = _load_texts(spark, data_dir)
    aligned = align_documents(
        texts,
        count_links(
            texts, get_tokenizer_path(VOCABULARY), get_tokenizer_path(PIECE_VOCABULARY)
        ),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        quality_rules.compute_quality_metrics(_load_texts(spark, data_dir)).drop("text")
    )
