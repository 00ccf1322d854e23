"""Five-stage pipeline from raw documents to packed training sequences, persisting each stage.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return only the columns of ``documents``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.llm import mixing, packing, pii, toxicity
from courtcast.llm.jaccard import JaccardJoin
from courtcast.llm.queries import training_labels
from courtcast.operators.joins import join_lookup
from courtcast.sources.folders import resolve_output_folder, scratch_scope
from courtcast.sources.store import Table
from courtcast.sources.tables import read_pages

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty texts and duplicate rows are kept."""
    docs = docs.select(*COLUMNS)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Texts with no words never match and are kept, as are rows with a null ID. Rows that share an
    ID are deduplicated to one with the longest text.
    """
    docs = docs.select(*COLUMNS)
    duplicate_ids = (
        JaccardJoin(docs).components().where("doc_id != component_id").select("doc_id")
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.desc(F.octet_length("text")), *COLUMNS
    )
    ranked = docs.dropna(subset="doc_id").withColumn(
        "row", F.row_number().over(longest_first)
    )
    deduplicated = (
        ranked.where("row = 1").drop("row").join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduplicated.unionByName(docs.where("doc_id IS NULL"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars`` for rows whose text changed.

    No rows are dropped, and null text stays null.
    """
    redacted = pii.redact_personal_data(
        docs.select(*COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.expr("if(text <=> original, n_chars, length(text))")
    return redacted.withColumn("n_chars", n_chars).drop("original")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger-than-average sources to their temperature-scaled targets.

    Other sources are kept in full. Null sources are treated as one source. Duplicate rows share
    a position in the schedule and are kept or dropped together.
    """
    docs = docs.select(*COLUMNS)
    schedule = mixing.mix_tempered(docs)
    excluded_keys = schedule.where("NOT in_mix").select("doc_id", "source")
    return join_lookup(docs, excluded_keys, ["doc_id", "source"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, returning one row of token IDs per piece. Null text counts as empty."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under ``out_dir``.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_pages(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_folder}/{name}")
        if not stage_table.exists():
            with scratch_scope():
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
