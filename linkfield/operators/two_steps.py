"""Two-hop reachability per account, used for follow suggestions and audience sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfield.operators.degrees import estimate_degrees
from linkfield.operators.numbering import with_row_number
from linkfield.operators.paths import find_skewed_accounts, join_steps
from linkfield.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    LookupTable,
    salted_join,
    skew_aware_join,
)
from linkfield.session import HOT_KEY_THRESHOLD
from linkfield.sources.edges import reverse_edges, drop_self_follows
from linkfield.storage.scratch import releasing_scratch, save

IS_EDGE = 1

# An account is a bridge if its path count exceeds both its degree and the hot key threshold by this factor.
BRIDGE_FACTOR = 16
# Block size for scanning a bridge's followees. Those followed by the most bridges come first.
FOLLOWEE_BLOCK_SIZE = 32
# Block size for joining the top candidates reached via bridges to the bridges' followers.
SHORTLIST_BLOCK_SIZE = 16


class TwoHopIndex:
    """Adjacency lists of the follow graph, materialized for a self-join.

    Duplicate edges and self-follows are ignored. Long lists are split across several rows. Accounts that
    own or join to a long list are hot keys (``crowded``), and their pairs are spread over many tasks.
    """

    def __init__(self, rows: DataFrame):
        edges = drop_self_follows(rows)
        threshold = HOT_KEY_THRESHOLD.of(rows.sparkSession)
        self.busiest = skewed = find_skewed_accounts(estimate_degrees(edges))
        self.crowded = NO_HOT_KEYS
        salted = edges.withColumn("part", F.lit(0))
        if skewed.totals["most_followees"] > threshold:
            followee_degrees = skewed.attach(edges, "dst", ids="out_degree").select(
                "src", "ids"
            )
            list_sizes = followee_degrees.union(
                skewed.table.select("account_id", "out_degree")
            )
            self.crowded = HotKeys.weighed(
                list_sizes.groupBy("src").agg(F.sum("ids").alias("ids")), "src", "ids"
            )
            salted = skewed.attach(
                edges, "src", "left", parts=f"out_degree div {threshold} + 1"
            )
            salted = salted.withColumn("part", F.expr("pmod(xxhash64(dst), parts)"))
        lists = (
            salted.groupBy("src", "part")
            .agg(F.collect_set("dst").alias("ids"))
            .drop("part")
        )
        saved = save(lists, ids=F.expr("coalesce(sum(size(ids)), 0)"))
        self.lists = saved.table
        self._size = saved.totals["ids"]
        self.bridges = None
        if (skewed.totals["heaviest"] or 0) > BRIDGE_FACTOR * threshold:
            is_bridge = f"volume > {BRIDGE_FACTOR} * greatest(in_degree + out_degree, {threshold})"
            bridges = LookupTable(
                skewed.table.filter(is_bridge), "account_id", weight="volume"
            )
            self.bridges = bridges if bridges.rows else None

    def edges(self) -> DataFrame:
        """Return the deduplicated edges."""
        return self.lists.selectExpr("src", "explode(ids) AS dst")

    def pairs(
        self,
        marked_pairs: DataFrame | None = None,
        over_bridges: bool = True,
        accounts: LookupTable | None = None,
    ) -> DataFrame:
        """Return ``src, dst, paths, marks`` for all pairs one or two hops apart or in ``marked_pairs``.

        ``marks`` is a bitmask combining ``IS_EDGE``, any flags from ``marked_pairs`` and, for pairs with
        two-hop paths, the ``as_src`` and ``as_dst`` flags of their endpoints in ``accounts``.
        To avoid shuffling individual paths, each account is joined to its followees' adjacency lists,
        which are then exploded and counted within the account's partition.
        """
        first_hop = second_hop = self.lists.selectExpr(
            "*", "0 AS marks", "CAST(NULL AS array<smallint>) AS id_marks"
        )
        if accounts:
            first_hop, second_hop = self._marked_lists(accounts)
        first_hop = first_hop.selectExpr("src", "explode(ids) AS y", "marks")
        second_hop = second_hop.selectExpr("src AS y", "ids", "id_marks")
        if not over_bridges:
            second_hop = self.bridges.attach(second_hop, "y", "left_anti")
        joined = join_steps(first_hop, second_hop, self.busiest, self._size)
        dst_lists = joined.selectExpr("src", "ids", "1 AS paths", "marks", "id_marks")
        dst_lists = dst_lists.union(
            self.lists.selectExpr("src", "ids", "0", str(IS_EDGE), "NULL")
        )
        if marked_pairs is not None:
            dst_lists = dst_lists.union(
                marked_pairs.selectExpr("src", "array(dst)", "0", "marks", "NULL")
            )
        if self.crowded:
            dst_lists = self.crowded.with_slices(dst_lists, "src")
            dst_lists = dst_lists.selectExpr(
                "*", "posexplode_outer(if(_slices > 1, ids, NULL)) AS (i, single)"
            ).selectExpr(
                *("src", "paths", "marks", "single"),
                "nvl2(single, array(single), ids) AS ids",
                "nvl2(single, array(id_marks[i]), id_marks) AS id_marks",
            )
        partitioned, group_keys = self.crowded.gather(dst_lists, "src", by="single")
        all_marks = F.expr("marks | nvl(id_marks[i], 0)" if accounts else "marks")
        return (
            partitioned.selectExpr(
                "*",
                "posexplode(ids) AS (i, dst)" if accounts else "explode(ids) AS dst",
            )
            .groupBy(*group_keys, "dst")
            .agg(F.sum("paths").alias("paths"), F.bit_or(all_marks).alias("marks"))
            .select("src", "dst", "paths", "marks")
        )

    def _marked_lists(self, accounts: LookupTable) -> tuple[DataFrame, DataFrame]:
        """Return the adjacency lists twice: with source ``marks``, and with per-destination ``id_marks``."""
        src_marks = accounts.table.selectExpr("account_id AS src", "as_src AS marks")
        followees = self.lists.selectExpr("src", "array_min(ids) AS part", "ids")
        followees = followees.selectExpr("src", "part", "explode(ids) AS dst")
        if not self.crowded:
            followees = followees.drop("part")
        followees = accounts.attach(followees, "dst", marks="smallint(as_dst)").groupBy(
            followees.columns[:-1]
        )
        followees = followees.agg(F.expr("collect_list(struct(dst, marks)) AS listed"))
        return (
            skew_aware_join(
                self.lists, src_marks, ["src"], accounts.rows, lambda: self.crowded
            ),
            followees.selectExpr(
                "src", "listed.dst AS ids", "listed.marks AS id_marks"
            ),
        )


class BridgeReachability:
    """Two-hop reachability via bridges: accounts with both very high in-degree and very high out-degree.

    Paths through bridges are too numerous to materialize. Instead, ``members`` stores the set of
    ``bridges`` each source follows, and ``targets`` stores the set of bridges that follow each
    destination (``sponsors``). A pair's path count is the size of their intersection. Members with the
    same bridge set form a ``circle`` and reach the same accounts, so this is computed once per circle.
    """

    def __init__(self, index: TwoHopIndex):
        self._steps = index
        members = (
            index.bridges.attach(index.edges(), "dst", "left", bridge="account_id")
            .groupBy("src")
            .agg(
                F.expr("sort_array(collect_list(bridge)) AS bridges"),
                F.expr("count(*) AS degree"),
            )
            .filter("size(bridges) > 0")
            .withColumn("circle", F.expr("md5(string(bridges))"))
        )
        bridge_edges = index.bridges.attach(index.lists, "src", "left_semi").selectExpr(
            "src", "explode(ids) AS dst"
        )
        targets = bridge_edges.groupBy("dst").agg(
            F.expr("sort_array(collect_list(src)) AS sponsors")
        )
        self.members = save(members, ids=F.expr("nvl(sum(size(bridges) + 4), 0)"))
        self.targets = save(targets, ids=F.expr("nvl(sum(size(sponsors)), 0)"))

    def pairs(self, also: DataFrame) -> DataFrame:
        """Return total path counts for pairs within two hops without bridges, plus the pairs in ``also``.

        ``bridged_paths`` is the number of those paths that pass through a bridge.
        """
        index = self._steps
        members = self.members
        targets = self.targets
        pairs = index.pairs(also.withColumn("marks", F.lit(0)), over_bridges=False)
        pairs = skew_aware_join(
            pairs,
            members.table,
            ["src"],
            members.totals["ids"],
            lambda: index.crowded,
            "left",
        )
        pairs = skew_aware_join(
            pairs, targets.table, ["dst"], targets.totals["ids"], how="left"
        )
        pairs = pairs.withColumn(
            "bridged_paths",
            F.expr("nvl(array_size(array_intersect(bridges, sponsors)), 0)"),
        )
        return pairs.withColumn("paths", F.expr("paths + bridged_paths"))

    def shortlists(self, count: int) -> DataFrame:
        """Return, for each member, enough of its circle's top candidates to include ``count`` unfollowed ones.

        Each circle first scans the leading blocks of its bridges, and the candidate at position
        ``wanted`` sets the cutoff. A target's sponsor count is an upper bound on its path count, so
        any remaining block that cannot beat the cutoff is pruned.
        """
        circles = self.members.table.groupBy("circle", "bridges").agg(
            F.expr(f"max(degree) + {count + 1} AS wanted")
        )
        blocks = self._followee_blocks()
        is_leading = F.col("block") * FOLLOWEE_BLOCK_SIZE < F.col("wanted")

        def scan_blocks(circles: DataFrame, condition: Column) -> DataFrame:
            candidates = (
                self._cross(circles, blocks)
                .filter(condition)
                .selectExpr("*", "inline(targets)")
            )
            return candidates.withColumn(
                "rank",
                _ranking_key(
                    F.size(F.array_intersect("bridges", "sponsors")), F.col("dst")
                ),
            )

        def select_top(candidates: DataFrame) -> DataFrame:
            candidates = candidates.select("circle", "wanted", "rank").distinct()
            return with_row_number(
                candidates, "place", ["rank"], ["circle"], self.members.rows
            ).filter("place <= wanted")

        initial_top = select_top(scan_blocks(circles, is_leading))
        cutoffs = circles.join(
            initial_top.filter("place = wanted").selectExpr("circle", "rank AS bar"),
            "circle",
        )
        best_case_rank = _ranking_key(
            F.least("most_sponsors", F.size("bridges")), F.col("lowest_id")
        )
        better_candidates = scan_blocks(
            cutoffs, ~is_leading & (best_case_rank < F.col("bar"))
        ).filter("rank < bar")
        final_top = select_top(
            initial_top.drop("place").union(
                better_candidates.select("circle", "wanted", "rank")
            )
        )
        top_blocks = final_top.groupBy(
            "circle", F.expr(f"(place - 1) div {SHORTLIST_BLOCK_SIZE} AS block")
        )
        top_blocks = save(top_blocks.agg(F.collect_list("rank.id").alias("ids")))
        block_numbers = F.expr(
            f"explode(sequence(0, (degree + {count}) div {SHORTLIST_BLOCK_SIZE})) AS block"
        )
        member_blocks = self.members.table.select("src", "circle", block_numbers)
        joined = skew_aware_join(
            member_blocks,
            top_blocks.table,
            ["circle", "block"],
            top_blocks.rows * SHORTLIST_BLOCK_SIZE,
        )
        return joined.selectExpr("src", "explode(ids) AS dst")

    def sizes(self) -> DataFrame:
        """Count the distinct accounts each member reaches via bridges, as ``reached``.

        Each bridge's followees are encoded as bitmaps over the target row numbers. The bitmaps of a
        circle's bridges are ORed per bucket, and only the counts are kept.
        """
        bitmaps = (
            with_row_number(self.targets.table, "number", ["sponsors", "dst"])
            .selectExpr("explode(sponsors) AS bridge", "number")
            .groupBy("bridge", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
            )
        )
        sizes = (
            self._cross(
                self.members.table.select("circle", "bridges").distinct(), bitmaps
            )
            .groupBy("circle", "bucket")
            .agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("reached"))
            .groupBy("circle")
            .agg(F.sum("reached").alias("reached"))
        )
        return LookupTable(sizes, "circle").attach(
            self.members.table.select("src", "circle"), "circle", reached="reached"
        )

    def _followee_blocks(self) -> DataFrame:
        """Split the ``targets`` of each ``bridge`` into numbered blocks, by descending sponsor count."""
        followees = self.targets.table.selectExpr("explode(sponsors) AS bridge", "*")
        order = [F.size("sponsors").desc(), "dst"]
        followees = with_row_number(
            followees, "place", order, ["bridge"], self._steps.bridges.rows
        )
        blocks = followees.groupBy(
            "bridge", F.expr(f"(place - 1) div {FOLLOWEE_BLOCK_SIZE} AS block")
        ).agg(
            F.expr("collect_list(struct(dst, sponsors)) AS targets"),
            F.expr("max(size(sponsors)) AS most_sponsors"),
            F.expr("min(dst) AS lowest_id"),
        )
        return save(blocks).table

    def _cross(self, circles: DataFrame, per_bridge: DataFrame) -> DataFrame:
        """Join each circle to the ``per_bridge`` rows of its bridges, salting hot keys."""
        circle_bridges = circles.withColumn("bridge", F.explode("bridges"))
        hot_keys = self._steps.bridges.hot
        estimated_rows = self.members.totals["ids"]
        return salted_join(
            per_bridge, circle_bridges, ["bridge"], hot_keys, right_rows=estimated_rows
        )


def _ranking_key(path_count: Column, account_id: Column) -> Column:
    """Build a sort key that orders by path count descending, then by account id ascending."""
    return F.struct((-path_count).alias("lack"), account_id.alias("id"))


@releasing_scratch
def suggestions(rows: DataFrame, count: int) -> DataFrame:
    """Return each account's top ``count`` unfollowed accounts, by how many of its followees follow them.

    Spark applies the per-account limit within each task before the window's shuffle.
    """
    index = TwoHopIndex(rows)
    if index.bridges:
        bridge_reach = BridgeReachability(index)
        pairs = bridge_reach.pairs(also=bridge_reach.shortlists(count))
    else:
        pairs = index.pairs()
    rank_window = Window.partitionBy("src").orderBy(F.desc("paths"), "dst")
    return (
        pairs.filter(f"src != dst AND marks != {IS_EDGE}")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .selectExpr("src AS account_id", "dst AS suggested_id", "paths", "place")
    )


@releasing_scratch
def audiences(rows: DataFrame) -> DataFrame:
    """Count each followed account's direct ``followers`` and its ``audience`` within two hops."""
    index = TwoHopIndex(reverse_edges(rows))
    if index.bridges:
        bridge_reach = BridgeReachability(index)
        pairs = bridge_reach.pairs(
            also=bridge_reach.members.table.selectExpr("src", "src AS dst")
        )
        # sizes() already counts everything reached via bridges, including the account itself, so subtract it here.
        reach_counts = pairs.selectExpr(
            "src", "marks", "int(src != dst) - int(bridged_paths > 0) AS reached"
        )
        reach_counts = reach_counts.union(
            bridge_reach.sizes().selectExpr("src", "0", "reached")
        )
    else:
        reach_counts = index.pairs().selectExpr(
            "src", "marks", "int(src != dst) AS reached"
        )
    return reach_counts.groupBy(F.col("src").alias("account_id")).agg(
        F.expr(f"count_if(marks = {IS_EDGE}) AS followers"),
        F.expr("sum(reached) AS audience"),
    )
