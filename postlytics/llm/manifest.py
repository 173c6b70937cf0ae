"""A Merkle tree over a dataset, and proofs that documents are unchanged.

Every document is a leaf: the SHA-256 of its fields.  The leaves of a language,
in the order of their ids, are hashed in runs of eight, these digests again in
runs of eight, and so on up to one digest; the languages' digests are hashed
likewise up to the root.  Each built node is a row with its run of digests and a
link to its parent.

To check documents, a recursive query climbs from every leaf to the root.  At each
node it appends the siblings to the leaf's proof and folds them with the digest
that the document has now.  The result equals the root only if the
document is unchanged.  The leaves of one run climb as one row, because all their
siblings beyond the run are the same.

Fields that are null count as such, apart from empty ones.  Documents without a
language come first, as a language of their own, and those without an id first
within theirs.  Rows that share an id are ordered by their digests; equal rows
are leaves of their own.  An empty table has no leaves, nodes or proofs.  Columns
other than the five fields stay in the leaves, except that those named like the
manifest's own are replaced.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.common import read_table
from postlytics.llm.ordering import add_earlier, written
from postlytics.session import run_folder

ARITY = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
TOP_NODES = 4096  # the uppermost nodes, some 300 bytes each, are broadcast
LANGUAGES = -1  # number of the tree whose leaves are the languages
RESERVED = ["place", "tree", "height", "above", "above_slot", "up", "slot", "subroot"]
UP = "struct<tree:int,level:int,place:long>"


class Manifest(NamedTuple):
    """``runs``: up to eight ``leaves`` in a row, their language's ``subroot``, and whether they are ``hashed`` as a run.

    ``nodes``: ``node`` and ``run`` (the children's digests in a row).  Both have ``up``, the
    link to the parent, and ``slot``, the place in the parent's run.
    """

    runs: DataFrame
    nodes: DataFrame
    root: str | None


def document_digest(text: str | Column = "text") -> Column:
    """Binary digest of a document's fields, with ``text`` in place of its text."""

    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    fields = [F.col(c) for c in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return F.unhex(F.sha2(F.concat(*map(field, fields)).cast("binary"), 256))


def digest(joined: Column) -> Column:
    """Digest of a row of binary digests, which are hashed as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(joined)).cast("binary"), 256))


def levels(n: Column) -> Column:
    """How many levels stand above ``n`` leaves: the octal digits of ``n - 1``."""
    return F.when(n > 1, F.length(F.conv((n - 1).cast("string"), 10, ARITY))).otherwise(0)


def _up(tree: Column, level: int, place: Column, height: Column, above: Column) -> Column:
    """Link to the parent of the node at ``place``; the top node of a tree goes to ``above``."""
    parent = F.struct(tree.cast("int").alias("tree"), F.lit(level + 1).alias("level"), F.floor(place / ARITY).cast("long").alias("place"))
    return F.when(height > level, parent).otherwise(above)


def _slot(level: int, place: Column, height: Column, above: Column) -> Column:
    return F.when(height > level, (place % ARITY).cast("int")).otherwise(above)


def build_tree(rows: DataFrame, folder: str, most: int) -> DataFrame:
    """Write all nodes over ``rows`` level by level; return each tree's top digest.

    ``rows`` has ``tree``, ``place``, ``height``, ``digest``, ``above`` and ``above_slot`` (the link of the tree's top).
    """
    spark, schema = rows.sparkSession, f"tree int, place long, height int, digest binary, above {UP}, above_slot int"
    tops = [rows.where("height = 0").select("tree", "digest")]
    for level in range(1, most + 1):
        parents = rows.where(F.col("height") >= level).groupBy("tree", F.floor(F.col("place") / ARITY).alias("place"))
        run = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: F.hex(x["digest"])), "")  # eight at most
        built = parents.agg(F.unhex(run).alias("run"), *(F.first(c).alias(c) for c in ("height", "above", "above_slot")))
        node = F.struct(F.col("tree"), F.lit(level).alias("level"), F.col("place").cast("long").alias("place")).alias("node")
        up = _up(F.col("tree"), level, F.col("place"), F.col("height"), F.col("above")).alias("up")
        slot = _slot(level, F.col("place"), F.col("height"), F.col("above_slot")).alias("slot")
        built.select("tree", "place", "height", digest(F.col("run")).alias("digest"), "above", "above_slot", node, "run", up, slot).write.parquet(f"{folder}/level={level}")
        rows = spark.read.schema(schema).parquet(f"{folder}/level={level}")
        tops.append(rows.where(F.col("height") == level).select("tree", "digest"))
    return reduce(DataFrame.unionByName, tops)


def build_manifest(documents: DataFrame) -> Manifest:
    """The tree over ``documents``, which have ``doc_id``, ``lang`` and ``leaf`` (see ``document_digest``)."""
    spark, documents = documents.sparkSession, documents.drop(*RESERVED)
    placed = written(add_earlier(documents, "lang", ["doc_id", "leaf"], {"place": F.lit(1)}), "leaves")
    order = Window.orderBy("lang")  # one row for each language
    languages = placed.groupBy("lang").agg(F.count("*").alias("n")).select(F.col("lang").alias("_lang"), (F.row_number().over(order) - 1).alias("tree"), levels(F.col("n")).alias("height"))
    languages = written(languages, "languages")
    count, most = languages.agg(F.count("*"), F.coalesce(F.max("height"), F.lit(0))).first()
    height = levels(F.lit(count))
    above = _up(F.lit(LANGUAGES), 0, F.col("tree"), height, F.lit(None).cast(UP)).alias("above")
    languages = languages.select("*", above, _slot(0, F.col("tree"), height, F.lit(None).cast("int")).alias("above_slot"))

    nodes, schema = run_folder(spark, "nodes"), f"node {UP}, run binary, up {UP}, slot int"
    spark.createDataFrame([], schema).write.parquet(f"{nodes}/start")  # a single document has no nodes
    rows = placed.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
    tops = written(build_tree(rows.select("tree", "place", "height", F.col("leaf").alias("digest"), "above", "above_slot"), f"{nodes}/documents", most), "subroots")
    over = tops.select(F.lit(LANGUAGES).alias("tree"), F.col("tree").cast("long").alias("place"), height.alias("height"), "digest", F.lit(None).cast(UP).alias("above"), F.lit(None).cast("int").alias("above_slot"))
    root = build_tree(over, f"{nodes}/languages", spark.range(1).select(height).first()[0]).first()
    subroots = tops.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    leaves = F.transform(F.array_sort(F.collect_list(F.struct("place", F.struct(*(f"`{c}`" for c in documents.columns)).alias("leaf")))), lambda x: x["leaf"])
    runs = rows.groupBy("tree", F.floor(F.col("place") / ARITY).alias("place")).agg(leaves.alias("leaves"), *(F.first(c).alias(c) for c in ("height", "above", "above_slot")))
    up = _up(F.col("tree"), 1, F.col("place"), F.col("height"), F.col("above")).alias("up")
    slot = _slot(1, F.col("place"), F.col("height"), F.col("above_slot")).alias("slot")
    # A language's only document is its subroot, and no run.
    runs = runs.join(subroots, F.col("tree") == F.col("_tree")).select("leaves", "subroot", (F.col("height") > 0).alias("hashed"), up, slot)
    return Manifest(runs, spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(nodes), root and root.digest.hex())


CLIMB = """
WITH RECURSIVE climb AS (
  SELECT * FROM {runs}
  UNION ALL
  SELECT
    child.leaves,
    child.subroot,
    parent.up,
    parent.slot,
    transform(child.folded, own -> unhex(sha2(cast(lower(hex(concat(left(parent.run, 32 * child.slot), own, substring(parent.run, 32 * child.slot + 33)))) AS binary), 256))),
    concat(child.proof, left(parent.run, 32 * child.slot), substring(parent.run, 32 * child.slot + 33))
  FROM climb child JOIN {nodes} parent ON child.up = parent.node
)
SELECT * FROM climb WHERE {arrived} LIMIT ALL
"""


def climb(manifest: Manifest, now: str, top_nodes: int = TOP_NODES) -> DataFrame:
    """The leaves with ``subroot``, ``folded``, the root that results from their digests in column ``now``, and ``proof``, all siblings in a row.

    The lower nodes are joined by shuffles, as each has few leaves below it.  The uppermost, which
    all leaves pass, are few and broadcast.
    """
    spark, documents = manifest.runs.sparkSession, manifest.nodes.where(F.col("node.tree") != LANGUAGES)
    sizes = {r.level: r.n for r in documents.groupBy("node.level").agg(F.count("*").alias("n")).collect()}
    first = min(level for level in range(1, len(sizes) + 2) if sum(n for k, n in sizes.items() if k >= level) <= top_nodes)
    upper = (F.col("node.level") >= first) | (F.col("node.tree") == LANGUAGES)

    def others(place: Column) -> Column:
        return F.filter("leaves", lambda _, k: k != place)

    def joined(leaves: Column) -> Column:
        return F.unhex(F.array_join(F.transform(leaves, lambda x: F.hex(x["leaf"])), ""))

    own = F.transform("leaves", lambda _, place: F.unhex(F.array_join(F.transform("leaves", lambda x, k: F.hex(F.when(k == place, x[now]).otherwise(x["leaf"]))), "")))
    folded = F.when(F.col("hashed"), F.transform(own, digest)).otherwise(F.transform("leaves", lambda x: x[now]))
    rows = manifest.runs.select("leaves", "subroot", "up", "slot", folded.alias("folded"), F.lit(b"").alias("proof"))
    lower = [(manifest.nodes.where(~upper), f"up IS NULL OR up.level >= {first} OR up.tree = {LANGUAGES}")] if first > 1 else []
    for nodes, arrived in [*lower, (F.broadcast(manifest.nodes.where(upper)), "up IS NULL")]:
        rows = spark.sql(CLIMB.format(runs="{runs}", nodes="{nodes}", arrived=arrived), runs=rows, nodes=nodes)
    siblings = F.transform("leaves", lambda _, place: joined(others(place))).alias("siblings")
    apart = rows.select("leaves", siblings, "folded", "subroot", "proof").select(F.inline(F.arrays_zip("leaves", "siblings", "folded")), "subroot", "proof")
    return apart.select("leaves.*", "subroot", "folded", F.concat("siblings", "proof").alias("proof"))


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """Check every document after a third of them had their text put in lower case."""
    docs = read_table(spark, base, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    now = document_digest(F.when(changed, lower).otherwise(F.col("text"))).alias("now")
    manifest = build_manifest(docs.select("doc_id", "lang", document_digest().alias("leaf"), now))
    found = climb(manifest, "now")

    def text(c: str) -> Column:
        return F.lower(F.hex(c)).alias(c)

    root = F.lit(manifest.root)
    proof = F.sha2(F.lower(F.hex("proof")).cast("binary"), 256).alias("proof_sha256")
    return found.select("doc_id", text("leaf"), text("subroot"), root.alias("root"), proof, text("folded").alias("folded_root"), (text("folded") == root).alias("verified"))
