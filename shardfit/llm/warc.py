r"""WARC archives: writing pages and reading records back.

``write`` makes one record per page: a ``response`` with the page's bytes, or a
``revisit`` that names an earlier record with an equal payload.  Both carry an
HTTP head that tells the payload's length.

``read`` splits archives at every ``WARC/1.``, so that many tasks share a large
file.  That text may stand inside a payload or a header (in a URL, say) too, so
each place is only a candidate, and a header goes on to the next blank line,
over all places that cut it.  Every candidate names its successor: the offset behind its own
header and content.  Candidates whose successor is the next candidate form
runs; pointer jumping over the runs, from offset 0 of each file, finds the
records that can be reached.  The rest is payload, and is put back into the
record that it was cut from.  Only offsets and lengths are shuffled, besides
the few records that contain a candidate.

A null payload is written as an empty one.  A record whose length does not lead to
another record or the file's end is damaged: it yields no row, nor does what stands
behind it in its file, which cannot be reached.  ``unreachable`` tells how much
that is.  An empty folder of archives gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.llm.tables import saved

MAGIC = "WARC/1."
BROADCAST_COPIES = 500_000
"""Lists of repeated payloads up to this length are broadcast, so that the pages need no shuffle."""
_END = "\r\n\r\n"


def deduplicated(pages: DataFrame, key: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1, hexadecimal), ``size`` and ``refers_to``.

    Of equal payloads of at least ``least_bytes``, the one with the largest key
    stays; the others refer to it.  The added names must be free.
    """
    data = pages.withColumn(payload, F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary")))
    data = data.withColumn("digest", F.sha1(payload)).withColumn("size", F.octet_length(payload).cast("long"))
    last = F.max(key).alias("_last")
    groups = data.where(F.col("size") >= least_bytes).groupBy("digest").agg(last, F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    groups = saved(groups, "warc-copies")
    if groups.count() <= BROADCAST_COPIES:
        groups = F.broadcast(groups)
    other = F.when((F.col("size") >= least_bytes) & ~F.col(key).eqNullSafe(F.col("_last")), F.col("_last"))
    return data.join(groups, "digest", "left").withColumn("refers_to", other).drop("_last")


def write(pages: DataFrame, path: str, key: str, payload: str, url: str, digest: str = "digest", size: str = "size", refers_to: str = "refers_to") -> None:
    """Write one record per row to archives in the new folder ``path``."""
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col(refers_to).isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col(size).cast("string"), F.lit(_END))
    body = F.when(revisit, F.lit("")).otherwise(F.col(payload).cast("string"))
    length = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col(size))
    target = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20]", "%20")
    value = F.concat(
        F.lit(f"{MAGIC}1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name(key), F.lit("\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col(digest),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name(refers_to))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"),
        F.lit(_END), http, body,
    )
    pages.select(value.alias("value")).write.option("lineSep", _END).text(path)


def _field(header: Column, name: str) -> Column:
    value = F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _candidates(pieces: DataFrame) -> DataFrame:
    """Offset of every piece, and the successor of those with a readable header."""
    header = F.substring_index("value", _END, 1)
    facts = pieces.select(
        "file", "block", "line", F.octet_length("value").alias("size"), F.octet_length(header).alias("head"),
        _field(header, "Content-Length").cast("long").alias("content"), F.contains("value", F.lit(_END)).alias("closed"),
    )
    order = Window.partitionBy("file").orderBy("block", "line")
    step = F.col("size") + len(MAGIC)
    # a piece begins behind the magic that cut it off; the record begins before it
    placed = facts.withColumn("offset", F.sum(step).over(order) - step - len(MAGIC))
    # a header without an end goes on in the pieces behind it, up to the first that has one
    onward = Window.partitionBy("file").orderBy(F.desc("offset"))
    nearest = lambda test, value: F.last(F.when(test, value), ignorenulls=True).over(onward)
    placed = placed.select(
        "file", "block", "line", "size", "offset", nearest(F.col("closed"), F.col("offset")).alias("closing"),
        nearest(F.col("closed"), F.col("offset") + len(MAGIC) + F.col("head")).alias("end"),
        nearest(F.col("content").isNotNull(), F.struct("offset", "content")).alias("told"),
    )
    placed = placed.withColumn("content", F.when(F.col("told.offset") <= F.col("closing"), F.col("told.content")))
    placed = placed.withColumn("successor", F.col("end") + F.col("content") + 2 * len(_END)).drop("closing", "end", "told")
    # the first piece of a file is what stands before its first magic
    broken = ~F.lag("successor").over(order).eqNullSafe(F.col("offset"))
    return placed.withColumn("run", F.sum(broken.cast("int")).over(order))


def _reached(candidates: DataFrame) -> DataFrame:
    """Runs that can be reached from offset 0, and where they are entered."""
    last = candidates.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("successor"))
    inside = candidates.select("file", F.col("offset").alias("successor"), F.col("run").alias("to"), F.col("offset").alias("entry"))
    jumps = saved(last.join(inside, ["file", "successor"]).select("file", "run", "to", "entry"), "warc-jumps")
    reached = candidates.where("offset = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    if jumps.isEmpty():
        return reached
    reached, known = saved(reached, "warc-reached"), 0
    while (count := reached.count()) > known:
        known = count
        more = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = saved(reached.union(more).groupBy("file", "run").agg(F.min("entry").alias("entry")), "warc-reached")
        on = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("_to"), F.col("entry").alias("_entry"))
        jumps = saved(jumps.join(on, ["file", "to"]).select("file", "run", F.col("_to").alias("to"), F.col("_entry").alias("entry")), "warc-jumps")
    return reached


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives' text, cut at every place where a record may begin."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )


def _cut(pieces: DataFrame) -> DataFrame:
    """Pieces that are no whole record, with the ``owner`` record that they belong to, or null."""
    candidates = saved(_candidates(pieces), "warc-candidates")
    entered = _reached(candidates)
    order = Window.partitionBy("file").orderBy("offset")
    real = F.col("entry").isNotNull() & (F.col("offset") >= F.col("entry")) & F.col("content").isNotNull()
    judged = candidates.join(entered, ["file", "run"], "left").withColumn("real", real)
    judged = judged.withColumn("whole", F.col("real") & (F.col("successor") == F.col("offset") + len(MAGIC) + F.col("size")))
    # what is no record belongs to the record before it, up to that record's end
    before = lambda value: F.last(F.when(F.col("real"), F.col(value)), ignorenulls=True).over(order)
    judged = judged.withColumn("owner", before("offset")).withColumn("until", before("successor"))
    odd = judged.where("not whole and (offset >= 0 or size > 0)").withColumn("owner", F.when(F.col("offset") < F.col("until"), F.col("owner")))
    odd = saved(odd.select("file", "block", "line", "offset", "size", "owner", "until"), "warc-odd")
    # only lengths are summed here, so a damaged record that claims the rest of its file costs nothing
    sums = odd.where("owner is not null").groupBy("file", "owner").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"), F.max("until").alias("until"))
    sound = sums.where("bytes = until - owner").select("file", "owner", F.lit(True).alias("sound"))
    return odd.join(sound, ["file", "owner"], "left").select("file", "block", "line", "offset", "size", F.when(F.col("sound"), F.col("owner")).alias("owner"))


def unreachable(spark: SparkSession, path: str) -> DataFrame:
    """Per damaged archive: ``file``, ``offset`` of the first lost byte, and the number of lost ``bytes``."""
    lost = _cut(_pieces(spark, path)).where("owner is null")
    return lost.groupBy("file").agg(F.greatest(F.min("offset"), F.lit(0)).alias("offset"), F.sum(F.col("size") + len(MAGIC)).alias("bytes"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``digest``, ``size`` (of the full payload, also for revisits) and
    ``payload`` (binary; empty for revisits).
    """
    pieces = _pieces(spark, path)
    odd = saved(_cut(pieces), "warc-parts")
    plain = pieces.join(odd.select("file", "block", "line"), ["file", "block", "line"], "left_anti").select("value")
    parts = pieces.join(odd, ["file", "block", "line"]).where("owner is not null").groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("parts")
    )
    joined = parts.select(F.array_join(F.col("parts.value"), MAGIC).alias("value"))

    header = F.substring_index("value", _END, 1)
    data = plain.union(joined).select(header.alias("header"), F.col("value").cast("binary").alias("value"))
    content = _field(F.col("header"), "Content-Length").cast("int")
    block = F.substring(F.col("value"), F.octet_length("header") + len(_END) + 1, content)
    data = data.where(content.isNotNull()).select("header", block.alias("block"))
    is_http = F.coalesce(_field(F.col("header"), "Content-Type"), F.lit("")).startswith("application/http")
    http = F.when(is_http, F.substring_index(F.col("block").cast("string"), _END, 1))
    payload = F.when(http.isNull(), F.col("block")).otherwise(
        F.substring(F.col("block"), F.octet_length(http) + len(_END) + 1, F.octet_length("block"))
    )
    data = data.select("header", http.alias("http"), payload.alias("payload"))
    kind = _field(F.col("header"), "WARC-Type")
    told = _field(F.col("http"), "Content-Length").cast("long")
    size = F.when(kind == "revisit", told).otherwise(F.octet_length("payload").cast("long"))
    bare = lambda name: F.regexp_replace(_field(F.col("header"), name), "[<>]", "")
    return data.select(
        bare("WARC-Record-ID").alias("record_id"), kind.alias("record_type"), _field(F.col("header"), "WARC-Target-URI").alias("target_uri"),
        bare("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_field(F.col("header"), "WARC-Payload-Digest"), "^sha1:", "").alias("digest"), size.alias("size"), "payload",
    )
