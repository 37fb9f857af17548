"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the
full output of the previous stage. All but the last preserve the input columns, regardless of their names.
Every stage handles texts of any length without truncation, and returns no rows for an empty table.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.text import named
from barframe.llm import decontamination, language, near_duplicates, pii
from barframe.llm.packing import assemble_sequences, pack_pieces
from barframe.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, VOCABULARY, table
from barframe.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from barframe.scratch import materialize
from barframe.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Cap a stage's Arrow batches at 8 MB, unless the session sets a size. Both the JVM and Python hold each batch.

    The stage and its result use a separate session with a copy of the caller's config, leaving the original unchanged.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        session = spark.newSession()
        view = f"documents_{uuid.uuid4().hex}"
        inherited_conf = session.conf.getAll
        for name, value in (
            {_ARROW_BATCH_BYTES_KEY: "8m"} | spark.conf.getAll
        ).items() - inherited_conf.items():
            session.conf.set(name, value)
        docs.createGlobalTempView(view)
        session_docs = session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        spark.catalog.dropGlobalTempView(view)
        return stage(session, session_docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on their ``lang`` labels.

    Null texts and texts without letters are always dropped. A null label only excludes its row from training, and
    if there are no labels at all, every text with a letter is kept. Duplicate rows are kept or dropped together.
    """
    identified = language.identify_languages(
        _nest_input_columns(docs), language.fit_language_model(docs)
    )
    return _restore_input_columns(identified.filter(~F.col("rejected")), docs)


@_with_arrow_batch_limit
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (at least 80% similarity on five-word shingles).

    Rows that share an id are deduplicated. Rows with a null id and texts without words are not clustered and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a text window from the ``benchmark`` table. Null and empty texts are kept."""
    scanned = decontamination.find_contamination(
        _nest_input_columns(docs), table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(decontamination.drop_contaminated(scanned), docs)


@_with_arrow_batch_limit
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` where the text changed. No rows are dropped."""
    detected = pii.detect_pii(
        _nest_input_columns(docs), pii.fit_on_synthetic_spans(docs)
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("pii_spans") > 0, F.length("redacted_text")).otherwise(
            F.col("given.n_chars")
        )
        detected = detected.withColumn(
            "given", F.col("given").withField("n_chars", n_chars)
        )
    return _restore_input_columns(
        detected.withColumn("text", F.col("redacted_text")), docs
    )


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a sequence.

    Every row is packed. A null or empty text produces only the end-of-document token.
    """
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each intermediate result as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write one row of token ids for each training sequence."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.tables)
    ).write.parquet(args.output)


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest all input columns except ``text`` in a struct, so that result columns cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*map(named, docs.drop("text").columns)).alias("given"),
    )


def _restore_input_columns(nested_docs: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_docs.select("text", "given.*").select(*map(named, docs.columns))


if __name__ == "__main__":
    main()
