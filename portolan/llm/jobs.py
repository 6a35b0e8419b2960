"""The operators applied to the stored tables of a corpus.

Every job takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from portolan.llm.boilerplate import drop_site_boilerplate, page_lines, url_host
from portolan.llm.decontamination import benchmark_overlap
from portolan.llm.fill_in_middle import fill_in_middle, restored_text
from portolan.llm.fingerprints import fingerprints_with_edits
from portolan.llm.importance import importance_resample
from portolan.llm.licenses import inherited_licenses, url_path
from portolan.llm.near_duplicates import near_duplicate_groups
from portolan.llm.packing import pack_documents
from portolan.llm.repeated_passages import drop_repeated_passages
from portolan.llm.secret_scan import find_secrets
from portolan.llm.storage import stored
from portolan.llm.surrogates import replace_private_data
from portolan.llm.token_counts import prefix_token_counts
from portolan.llm.tokens import tokenizer_file
from portolan.llm.toxicity import learn_toxicity, toxicity_score

TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id) -> F.Column:
    """A third of the documents, by id, whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024)


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    texts = table(spark, folder, "pages").select("page_id", url_host(F.col("url")).alias("site"), page_lines(F.col("html")).alias("text"))
    # The texts are read twice; taking them out of the markup costs more than storing them.
    return drop_site_boilerplate(stored(texts, "page-texts"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_model(spark: SparkSession, folder: str):
    """The lexicon learned from the labels that aren't held out."""
    labels = table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return learn_toxicity(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    score = toxicity_score(toxicity_model(spark, folder), F.col("text"))
    return (table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, percent=80)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    counts = prefix_token_counts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it."""
    return (fingerprints_with_edits(table(spark, folder, "documents"))
            .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"))


def documents_with_surrogates(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced; ``key`` defaults to a new one for each run."""
    return replace_private_data(table(spark, folder, "documents"), key or secrets.token_bytes(32))


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every web page states itself or has from a folder above it."""
    pages = table(spark, folder, "pages")
    return inherited_licenses(pages.select(url_path(F.col("url")).alias("path"), page_lines(F.col("html")).alias("text"), "page_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 20 words that occur earlier."""
    return (drop_repeated_passages(table(spark, folder, "documents"), 20)
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of likely credentials in every document, with a digest of those in known notations."""
    def joined(findings: F.Column) -> F.Column:
        return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("findings", lambda s: s["kind"] != "entropy")
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"), count("entropy"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 % of the documents drawn for their likeness to the benchmark texts, with every document's weight."""
    drawn = importance_resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, with digests of the sample and of the text rebuilt from it."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    samples = fill_in_middle(table(spark, folder, "documents"))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                          digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
