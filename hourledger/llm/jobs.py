"""Jobs that run each operator on a full table of a corpus directory, with production settings.

The directory contains `documents`, `labels`, `pages` and `embeddings` as `<table>.parquet`. A fixed
subset of the documents is excluded from training and flagged as `held_out` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from hourledger.llm import bpe
from hourledger.llm.curation import TOXICITY_THRESHOLD
from hourledger.llm.embedding_dedup import link_near_vectors
from hourledger.llm.exact_dedup import find_copies, normalize_text
from hourledger.llm.jaccard_join import link_similar_texts
from hourledger.llm.language_id import identify_languages, train_language_identifier
from hourledger.llm.language_model import score_texts
from hourledger.llm.licence_templates import NAME_TEMPLATES
from hourledger.llm.licences import scan_licences
from hourledger.llm.packing import tokenize_and_split, pack_pieces
from hourledger.llm.toxicity import score_toxicity, train_toxicity_model
from hourledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    label_urls,
    mine_rules,
)
from hourledger.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    tokenizer_file,
)

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# Hostname keywords that indicate adult, gambling, pharmacy and spam sites.
BLOCKED_HOST_WORDS = (
    "adult porn xxx bets betting casino poker pills viagra spam".split()
)

TOKENIZER_JSON = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether CRC-32 of the id string modulo `n_folds` is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from weak labels.

    A page is labelled as blocked if a site rule blocks it or its host contains a blocked keyword.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(label_urls(pages, SITE_RULES, BLOCKED_HOST_WORDS))
    return classify_urls(pages, SITE_RULES, mined_rules).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, split and pack `docs`, replacing each piece's token ids with their CRC-32."""
    pieces = tokenize_and_split(
        docs, read_tokenizer_json(tokenizer_file(TOKENIZER_JSON, tokenizer_dir))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    ranks = read_rank_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    ids = col("ids")
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(bpe.packed(ids, ranks), 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The `base` columns cover only licence name matches."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    template_names = [template.name for template in NAME_TEMPLATES]
    matches = col("matches")
    name_matches = col("named")
    return (
        scan_licences(read_table(spark, data_dir, "documents"))
        .withColumn(
            "named",
            F.filter(matches, lambda match: match["template"].isin(template_names)),
        )
        .select(
            "doc_id",
            "n_words",
            size(name_matches).cast("bigint").alias("n_base"),
            array_min(name_matches["start"]).alias("first_word"),
            array_max(name_matches["start"]).alias("last_word"),
            format_labels(name_matches).alias("base_labels"),
            format_labels(matches).alias("labels"),
            coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
        )
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=in_fold(0, 10)
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles."""
    return link_similar_texts(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, with the text's digest."""
    digest = sha2(normalize_text(), 256).alias("text_sha256")
    return find_copies(read_table(spark, data_dir, "documents"), carry=[digest])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_language_identifier(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicates within its label, and their canonical embedding."""
    return link_near_vectors(read_table(spark, data_dir, "embeddings"))
