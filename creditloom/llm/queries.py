"""Predefined corpus jobs. Each reads whole tables from `data_dir` and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import top_k
from creditloom.llm.boosted_trees import FlatTrees
from creditloom.llm.byte_bpe import ByteBpe, encode_documents
from creditloom.llm.embedding_dedup import near_duplicate_vectors
from creditloom.llm.jaccard_join import jaccard_join
from creditloom.llm.line_dedup import remove_repeated_lines
from creditloom.llm.packing import assign_sequence_ids, pack_sequences
from creditloom.llm.pii import detect_pii
from creditloom.llm.pii_labelers import PII_TYPES
from creditloom.llm.quality import fit_quality_model, quality_score
from creditloom.llm.token_files import read_token_files, write_token_files
from creditloom.llm.tokenizing import tokenize, get_tokenizer_path
from creditloom.llm.url_filter import Rule, classify_urls, extract_path
from creditloom.sources.storage import new_folder
from creditloom.sources.tables import read_table

MIN_QUALITY = 0.3
SEQUENCE_LENGTH = 1024
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding"), 256).alias("weights")
    )
    return top_k.search(
        top_k.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into length buckets and return each chunk's sequence assignment."""
    chunks = tokenize_and_pack(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_sequence_ids(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three or more lines from each document's text."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(embeddings, threshold=0.98, label_col="label")


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back for offsets, counts and checksums."""
    token_dir = output_dir or new_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        tokenize(docs, get_tokenizer_path("word_bpe_49k.json"), end_id=2), token_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. `held_out` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(train_quality_model(docs, data_dir)).alias("score")
    scored = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using `URL_RULES`, falling back to its host's reputation.

    A page whose path ends in the id of a labelled document inherits that document's label: bad if
    it is low quality or toxic. Other pages are classified but do not affect host reputation.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(extract_path(F.col("url")), r"/([0-9]++)(/|\.html)?\z", 1)
    doc_urls = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    return classify_urls(pages, doc_urls.join(labels, "doc_id"), URL_RULES)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = ByteBpe.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans as `kind:start:end`, ordered by type and start."""
    annotated_docs = detect_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def format_spans(type_name: str) -> Column:
        type_spans = F.filter("spans", lambda span: span["kind"] == type_name)
        return F.transform(
            type_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    base_types = [pii_type.name for pii_type in PII_TYPES if pii_type.base]
    return annotated_docs.select(
        "doc_id",
        *[
            F.size(format_spans(type_name)).cast("long").alias(f"n_{type_name}")
            for type_name in base_types
        ],
        F.sha2(F.concat_ws(",", *map(format_spans, base_types)), 256).alias(
            "base_sha256"
        ),
        F.concat_ws(
            ",", *[format_spans(pii_type.name) for pii_type in PII_TYPES]
        ).alias("spans"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> FlatTrees:
    """Train a quality model for the documents on an 80% split of the `labels` table."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Tokenize with byte-level BPE and end token 0, then pack into buckets in shared storage."""
    tokenized = tokenize(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pack_sequences(
        tokenized, new_folder(docs.sparkSession, "sequences"), SEQUENCE_LENGTH
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
