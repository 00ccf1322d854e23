"""Jobs that run the corpus operators on the tables in a data directory with default parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.arrays import string_array_literal
from courtcast.llm import chat, licenses, mixing, packing, pii, search, toxicity
from courtcast.llm.jaccard import JaccardJoin
from courtcast.llm.pii_labelers import BASE_PII_KINDS, PII_KINDS
from courtcast.sources.tables import read_pages, read_table

# One in FOLDS rows is held out from training; one in QUERY_SAMPLE_INTERVAL is a search query.
FOLDS = 5
QUERY_SAMPLE_INTERVAL = 20


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the holdout fold, whose labels must not be used to train."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the holdout fold."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def perspective_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from the perspective of each speaking role, with loss masks."""
    return chat.rotate_perspectives(
        read_table(spark, data_dir, "conversations"), speaker="role"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it declares."""
    return licenses.scan_licenses(read_pages(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base span counts by kind, a hash of its base spans, and all spans.

    Spans are serialized as comma-separated ``kind:start:end`` entries, sorted by kind, then start.
    """

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            kind_index = F.array_position(string_array_literal(PII_KINDS), span["kind"])
            text = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(kind_index, span["start"], text.alias("text"))

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    doc_spans = pii.find_personal_data(read_pages(spark, data_dir, "documents"))
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS],
        F.sha2(serialize_spans(F.col("base")), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(read_pages(spark, data_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def highest_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, scale: float = 64.0
) -> DataFrame:
    """For every twentieth embedding, find the top ``k`` others by quantized inner product."""
    vector = search.quantize(F.col("embedding"), scale).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_k(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights large sources."""
    return mixing.mix_tempered(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_pages(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    groups = JaccardJoin(read_pages(spark, data_dir, "documents")).components()
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")
