"""Landed feed documents: one row per fetch of an outside feed.

Documents are re-delivered as exact copies sharing a ``doc_id``; each counts
once. A document is *accepted* when its payload has its feed's format:

* a JSON object for ``sun``, ``gateway``, ``condition``, ``tides``, ``fire``
  and ``cities`` (an error object still counts as an object);
* well-formed XML whose root element is ``rss`` for ``warnings``;
* text holding both ``<html`` and ``</html>`` (any case) for ``battery`` and
  ``dams``.

Rejected documents carry a reason, ``empty`` for null or blank payloads and
``unparsable`` otherwise. Content inside accepted payloads is judged later by
each feed's normaliser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.sources.tables import read_table

JSON_FEEDS = ["sun", "gateway", "condition", "tides", "fire", "cities"]
XML_FEEDS = ["warnings"]
HTML_FEEDS = ["battery", "dams"]

# RSS item fields the warnings normaliser reads.
RSS_SCHEMA = ("channel struct<item: array<struct<title: string, link: string, pubDate: string>>>, "
              "_corrupt_record string")


# What may stand before a document's root element: a byte-order mark, white
# space, declarations, comments and a document type.
PROLOG = (r"^\uFEFF?(?:\s+|<\?[\s\S]*?\?>|<!--[\s\S]*?-->"
          r"|<!DOCTYPE[^>\[]*(?:\[[\s\S]*?\]\s*)?>)*+")
# Parts of a document whose text is not markup.
NOT_MARKUP = r"<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?\]\]>|<\?[\s\S]*?\?>"


def parse_rss(payload: Column) -> Column:
    return F.from_xml(F.regexp_replace(payload, PROLOG, ""), RSS_SCHEMA, {"mode": "PERMISSIVE"})


def is_json_object(payload: Column) -> Column:
    """Whether the payload is one JSON object and nothing else.

    Put between brackets it must read as a list of exactly one object; read by
    itself, whatever follows the first object would be ignored.
    """
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), F.lit(False))


def _is_rss(payload: Column) -> Column:
    """Whether the payload is well-formed XML with the one root element ``rss``."""
    markup = F.regexp_replace(F.regexp_replace(payload, PROLOG, ""), NOT_MARKUP, "")
    closed = (F.regexp_count(markup, F.lit(r"</rss\s*>")) == 1) & markup.rlike(r"</rss\s*>\s*$")
    one_root = markup.rlike(r"^<rss[\s>/]") & (closed | markup.rlike(r"^<rss[^<>]*/>\s*$"))
    return one_root & parse_rss(payload).getField("_corrupt_record").isNull()


def _is_html(payload: Column) -> Column:
    low = F.lower(payload)
    return low.contains("<html") & low.contains("</html>")


def acceptance(feed: Column, payload: Column) -> tuple[Column, Column]:
    """(accepted, reason) for a document of ``feed`` with ``payload``."""
    accepted = (F.when(payload.isNull(), F.lit(False))
                .when(feed.isin(JSON_FEEDS), is_json_object(payload))
                .when(feed.isin(XML_FEEDS), _is_rss(payload))
                .when(feed.isin(HTML_FEEDS), _is_html(payload))
                .otherwise(F.lit(False)))
    blank = payload.isNull() | payload.rlike(r"^\s*$")
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(blank, F.lit("empty"))
              .otherwise(F.lit("unparsable")))
    return accepted, reason


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` to distinct landed documents."""
    accepted, reason = acceptance(F.col("feed"), F.col("payload"))
    return docs.withColumn("accepted", accepted).withColumn("reason", reason)


def landed_documents(spark: SparkSession, data_dir: str, feeds: list[str] | None = None,
                     *wanted: Column) -> DataFrame:
    """Distinct landed documents (optionally of some feeds, and where ``wanted`` holds) with their verdict."""
    docs = read_table(spark, data_dir, "feed_docs")
    if feeds is not None:
        docs = docs.filter(F.col("feed").isin(feeds))
    for condition in wanted:
        docs = docs.filter(condition)
    return judge_documents(docs.dropDuplicates(["doc_id"]))


def accepted_documents(spark: SparkSession, data_dir: str, feed: str, *wanted: Column) -> DataFrame:
    """Distinct accepted documents of one feed, where the conditions ``wanted`` hold."""
    return landed_documents(spark, data_dir, [feed], *wanted).filter(F.col("accepted")).drop("accepted", "reason")


VERDICT_COLUMNS = ["doc_id", "feed", "source_key", "station_id", "fetched_at", "request_date",
                   "accepted", "reason"]


def document_verdicts(spark: SparkSession, data_dir: str, feeds: list[str] | None = None) -> DataFrame:
    """Distinct landed documents with their verdict, without payloads.

    Re-delivered copies of a document are identical, so each copy is judged
    where it is read and only the small verdict columns go through the
    de-duplicating shuffle, never the payloads. For jobs that need to know
    which documents exist and whether they were accepted, not their content.
    """
    docs = read_table(spark, data_dir, "feed_docs")
    if feeds is not None:
        docs = docs.filter(F.col("feed").isin(feeds))
    return judge_documents(docs).select(VERDICT_COLUMNS).dropDuplicates(["doc_id"])
