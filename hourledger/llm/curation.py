"""Document curation filters. Each returns the retained documents with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct

from hourledger.llm.exact_dedup import find_copies
from hourledger.llm.jaccard_join import link_similar_texts
from hourledger.llm.language_id import LanguageIdentifier, identify_languages
from hourledger.llm.toxicity import ToxicityModel, score_toxicity

TOXICITY_THRESHOLD = 0.7


def drop_ambiguous_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Remove rows whose text is null, contains no letters, or has an ambiguous language."""
    return (
        identify_languages(_wrap_rows(docs), model)
        .filter("NOT ambiguous")
        .select("whole.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Remove rows with a toxicity score of at least `threshold`. Null text is scored as empty."""
    scored_docs = score_toxicity(_wrap_rows(docs), model)
    return scored_docs.filter(col("score") < threshold).select("whole.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id; see `keep_documents`."""
    return keep_documents(docs, find_copies(docs).filter("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Keep the smallest id in each group of near-duplicate texts; see `keep_documents`.

    Texts without words never match another text, so they are retained.
    """
    return keep_documents(
        docs, link_similar_texts(docs, threshold).filter("doc_id = component_id")
    )


def keep_documents(docs: DataFrame, retained_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `retained_ids`, deduplicated on id and text.

    Rows with a null id cannot be matched by id, so they are all retained.
    """
    wrapped_docs = _wrap_rows(docs)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy("digest")
    )
    matched_docs = (
        wrapped_docs.select("whole", "doc_id", sha2("text", 256).alias("digest"))
        .join(retained_ids.select("doc_id"), "doc_id", "left_semi")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return matched_docs.select("whole.*").union(docs.filter(col("doc_id").isNull()))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in `whole` to avoid column name clashes."""
    return docs.select("doc_id", "text", struct("*").alias("whole"))
