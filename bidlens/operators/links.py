"""Links between bidders: rings that share accounts or addresses, and rivals
who bid from one client address.

No plan here forms the pairs of a group just to connect it. A value shared by
very many bidders is one more node, or is cut into blocks where the pairs
themselves are the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import ip_octets
from bidlens.schema import ENTITY, LABEL
from bidlens.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b), where the component
    is the smallest node that can be reached.

    Every round links each node's greater neighbours to the smallest one, then
    each node and its smaller neighbours to the smallest of them. Rounds grow
    with the logarithm of the graph's size, also for long chains, and a node
    with very many neighbours costs one row for each."""
    checkpoint_dir(edges.sparkSession)

    def linked_to_least(edges: DataFrame, greater: bool) -> DataFrame:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        near = edges.unionByName(turned) if greater else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        found = near.join(least, "a")
        found = found.where("b > a") if greater else found
        links = found.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not greater:
            links = links.unionByName(least.select("a", F.col("least").alias("b")))
        return links.where("a <> b").distinct()

    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges, before = edges.where("a <> b").distinct().checkpoint(), None
    while True:
        edges = linked_to_least(linked_to_least(edges, True), False).checkpoint()
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return (nodes.join(edges.select(F.col("a").alias("node"), "b"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def roster_members(labelled: DataFrame, scoring: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of both rosters: bidder, ``columns`` and the outcome, which is -1
    for bidders to be scored and null for labelled ones without one."""
    return (labelled.select(ENTITY, *columns, F.col(LABEL).alias("outcome"), F.lit(True).alias("known"))
            .unionByName(scoring.select(ENTITY, *columns, F.lit(None).cast("double").alias("outcome"), F.lit(False).alias("known"))))


def linked_rings(labelled: DataFrame, scoring: DataFrame, columns: list[str]) -> DataFrame:
    """Per bidder of either roster, the ring of bidders that it is connected to
    by equal values of a column, directly or through others: ``ring_id`` (the
    smallest bidder), ``ring_size``, ``n_labelled`` and ``n_robots``."""
    members = roster_members(labelled, scoring, columns)
    values = members.select(ENTITY, F.posexplode(F.array(*columns)).alias("at", "value")).where("value is not null")
    first = values.groupBy("at", "value").agg(F.min(ENTITY).alias("b"))
    edges = (values.join(first, ["at", "value"]).select(F.col(ENTITY).alias("a"), "b")
             .unionByName(members.select(F.col(ENTITY).alias("a"), F.col(ENTITY).alias("b"))))
    rings = connected_components(edges).select(F.col("node").alias(ENTITY), F.col("component").alias("ring_id"))
    facts = members.groupBy(ENTITY).agg(F.max("known").alias("known"), F.coalesce(F.max(F.col("outcome") == 1.0), F.lit(False)).alias("robot"))
    rings = rings.join(facts, ENTITY)
    sizes = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"), F.count_if("known").alias("n_labelled"),
                                         F.count_if("robot").alias("n_robots"))
    return rings.join(sizes, "ring_id").select(ENTITY, "ring_id", "ring_size", "n_labelled", "n_robots")


def shared_roster_values(labelled: DataFrame, scoring: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column and value of the rosters: its bidders, those with a
    label, the robots among them and their share. A bidder in both rosters
    counts with its labelled row."""
    rows = roster_members(labelled, scoring, columns).withColumn("known", F.col("known").cast("int"))
    own = rows.groupBy(ENTITY).agg(F.max_by(F.struct("known", "outcome", *columns), F.struct("known", *columns)).alias("own"))
    cells = own.select("own.*", F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(f"own.{c}").alias("value")) for c in columns])))
    found = cells.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n_bidders"), F.sum("known").alias("n_labelled"), F.count_if(F.col("outcome") == 1.0).alias("n_robots"))
    return found.withColumn("robot_share", F.when(F.col("n_labelled") > 0, F.col("n_robots") / F.col("n_labelled")))


def rival_pairs(bids: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs of bidders who bid in one auction from one valid client address,
    with the number of such auctions and addresses.

    The bidders of an (auction, address) group are dealt into blocks of about
    ``block``, and each pair of blocks is compared on its own, so that a group
    of any size spreads over many tasks and none holds all of it."""
    place = ["auction", "ip"]
    members = bids.where(F.col(ENTITY).isNotNull() & F.col("auction").isNotNull() & ip_octets("ip")[0].isNotNull()).select(ENTITY, *place).distinct()
    sizes = members.groupBy(*place).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = (members.join(sizes, place).withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64(ENTITY), "blocks").cast("int")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(ENTITY, *place, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    cell = [*place, "low", "high"]
    pairs = met.select(F.col(ENTITY).alias("bidder_a"), F.col("own").alias("own_a"), *cell).join(
        met.select(F.col(ENTITY).alias("bidder_b"), F.col("own").alias("own_b"), *cell), cell)
    # Two bidders of one block meet in several cells; theirs is (own, own).
    pairs = pairs.where((F.col("bidder_a") < F.col("bidder_b")) & (F.least("own_a", "own_b") == F.col("low"))
                        & (F.greatest("own_a", "own_b") == F.col("high")))
    return pairs.groupBy("bidder_a", "bidder_b").agg(
        F.count_distinct("auction").alias("n_auctions"), F.count_distinct("ip").alias("n_ips"))
