"""Near-duplicate documents: a forest of sorted MinHash orders, links confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.links import build_bloom, connected_components, maybe_listed, stored
from sparkfit.session import shuffle_partitions

MINIMA = 64
#: Orders of the forest, and how many minima two documents must share at its start to meet there. A pair
#: of similarity 0.75 meets in at least one order with probability 1 - (1 - 0.75**3)**16 = 0.9998.
ORDERS, DEPTH = 16, 3
#: Of the 64 minima, a pair of similarity 0.75 shares fewer than this with probability 0.0003.
ALIKE = 36
#: Minima compared where a region holds several components, and how many a pair of similarity 0.75 shares
#: with probability 0.9995. Copies edited further apart rarely reach that.
FINE, FINE_ALIKE = 512, 351
#: Rows of a region that are compared in one task.
REGION_ROWS = 2000
#: Counters that shingles share when the rare ones are looked for.
COUNTERS = 1 << 18

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    def series(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's ``width``-word shingles.

    A-Z are lower-cased; words are split at ASCII white space. A text with fewer words is one
    shingle; a null text or one without words has none.
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    gap = (raw == 32) | ((raw - np.uint8(9)) < 5)
    edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    width = min(width, len(words))
    count = len(words) - width + 1
    both = np.zeros(count, np.uint64)
    for k in range(width):
        both = both * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
    return np.unique(_mix(both + np.uint64(width)))


_MULTIPLY, _ADD = np.random.default_rng(7).integers(0, 1 << 32, (2, FINE, 1), np.uint32)
_MULTIPLY |= np.uint32(1)


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a non-empty set."""
    low = np.full(count, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1 << 12):
        np.minimum(low, (_MULTIPLY[:count] * short[at:at + (1 << 12)] + _ADD[:count]).min(axis=1), out=low)
    return low


def _first_bytes(low: np.ndarray) -> bytes:
    return (low >> np.uint32(24)).astype(np.uint8).tobytes()


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"]):
            found = shingle_set(text)
            if len(found):
                low = minima(found)
                mark = np.array([found.sum(), np.bitwise_xor.reduce(_mix(found))], np.uint64).view(np.int64)
                rows.append((key, len(found), mark[0], mark[1], low.tobytes(), _first_bytes(low)))
            else:
                rows.append((key, 0, 0, 0, None, None))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "mark1", "mark2", "minima", "brief"]).astype({"id": "Int64"})


def _forest(sets: DataFrame) -> DataFrame:
    """Each set's row in each order: ``region`` of the first minima shared, ``path`` of one byte for each further one."""
    orders = []
    for k in range(ORDERS):
        first = DEPTH * k
        orders.append(F.struct(
            F.xxhash64(F.lit(k), F.substring("minima", 4 * first + 1, 4 * DEPTH)).alias("region"),
            F.concat(F.substring("brief", first + 1, MINIMA), F.substring("brief", 1, first)).alias("path")))
    return sets.withColumn("_at", F.explode(F.array(*orders))).select("id", "n_shingles", "_at.*", *(c for c in sets.columns if c == "component"))


def _bytes(column: pd.Series, width: int = MINIMA) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, width)


def _may_link(path_a, size_a, path_b, size_b, alike: int = ALIKE) -> np.ndarray:
    return (np.minimum(size_a, size_b) * 4 >= np.maximum(size_a, size_b) * 3) & ((path_a == path_b).sum(axis=-1) >= alike)


def _filled(columns: dict) -> pd.DataFrame:
    kinds = {"a": "Int64", "b": "Int64", "region": "Int64", "score": "Int32", "size": "Int64", "centre": object}
    rows = pd.DataFrame(columns)
    return pd.DataFrame({name: rows[name].astype(kind) if name in rows else pd.Series([None] * len(rows), dtype=kind) for name, kind in kinds.items()})


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows next to each other in the order: those with the longest common path in their region.

    Also each stretch's centre as ``(a, null)``: the row that agrees best with the stretch's most frequent minima.
    """
    last = None
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        last = rows.tail(1)
        path, size, region, key = _bytes(rows["path"]), rows["n_shingles"].to_numpy(), rows["region"].to_numpy(), rows["id"].to_numpy()
        ok = (region[1:] == region[:-1]) & _may_link(path[1:], size[1:], path[:-1], size[:-1])
        yield _filled({"a": np.minimum(key[1:], key[:-1])[ok], "b": np.maximum(key[1:], key[:-1])[ok], "region": region[1:][ok]})
        edges = np.flatnonzero(np.diff(region, prepend=region[0] - 1, append=region[-1] - 1))
        centres = []
        for start, stop in zip(edges[:-1], edges[1:]):
            if stop - start > 2:
                part = path[start:stop]
                usual = np.array([np.bincount(column, minlength=256).argmax() for column in part.T], np.uint8)
                score = (part == usual).sum(axis=1)
                best = start + int(score.argmax())
                centres.append((key[best], region[best], int(score.max()), int(size[best]), path[best].tobytes()))
        if centres:
            yield _filled(dict(zip(("a", "region", "score", "size", "centre"), zip(*centres))))


def _around_centres(tree: DataFrame, order: DataFrame) -> DataFrame:
    """Candidate pairs of each region's centre with its other rows.

    Copies edited from one text are closest to that text and less close to each other. Linking them through
    it first leaves few components in a region, however many copies there are.
    """
    best = F.max_by(F.struct("a", "size", "centre"), F.struct("score", "a"))
    centres = stored(order.where("b is null").groupBy("region").agg(best.alias("_best")).select("region", "_best.*"), "centres")

    @F.pandas_udf("boolean")
    def near(path: pd.Series, size: pd.Series, centre: pd.Series, centre_size: pd.Series) -> pd.Series:
        return pd.Series(_may_link(_bytes(path), size.to_numpy(), _bytes(centre), centre_size.to_numpy()))

    return (maybe_listed(tree, F.col("region"), build_bloom(centres, "region")).join(centres, "region").where("id != a")
            .where(near("path", "n_shingles", "centre", "size"))
            .select(F.least("id", "a").alias("a"), F.greatest("id", "a").alias("b")))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share ``percent`` of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _across(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of a region's outsiders with its other rows, one for each component they reach."""
    rest, few = rows[~rows["outside"]], rows[rows["outside"]]
    fine, size, component, key, sets = _bytes(rest["fine"], FINE), *(rest[c].to_numpy() for c in ("n_shingles", "component", "id", "shingles"))
    found = []
    for x_fine, x in zip(_bytes(few["fine"], FINE), few.itertuples()):
        own, reached = np.frombuffer(x.shingles, np.uint64), {x.component}
        for k in np.flatnonzero(_may_link(fine, size, x_fine, x.n_shingles, FINE_ALIKE) & (component != x.component)):
            if component[k] not in reached and linked(own, np.frombuffer(sets[k], np.uint64), percent):
                reached.add(component[k])
                found.append((x.id, key[k]))
    return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def _meetings(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of an outsider and a row of another component that may link, by their short signatures."""
    rest, few = rows[~rows["outside"]], rows[rows["outside"]]
    brief, size, component, key = _bytes(rest["brief"]), *(rest[c].to_numpy() for c in ("n_shingles", "component", "id"))
    found = [np.empty((0, 2), np.int64)]
    for x_brief, x in zip(_bytes(few["brief"]), few.itertuples()):
        others = key[_may_link(brief, size, x_brief, x.n_shingles) & (component != x.component)]
        found.append(np.column_stack([np.minimum(others, x.id), np.maximum(others, x.id)]))
    return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])


def _several(rows: DataFrame, place: str) -> DataFrame:
    """The places that hold rows of several components: their size, and their most frequent component's.

    Of places with the same rows, as a passage makes them that some texts share, one is enough.
    """
    return (rows.groupBy(place, "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("rows")).groupBy(place)
            .agg(F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("main"),
                 F.max("n").alias("n_main"), F.count("*").alias("parts"), F.bit_xor("rows").alias("rows"))
            .where("parts > 1").dropDuplicates(["n", "rows"]).drop("parts", "rows"))


def _dealt(rows: DataFrame, place: str, columns: list[str]) -> DataFrame:
    """Rows in blocks ``(place, i, j)``, where those outside a place's most frequent component meet all its rows.

    Both sides are dealt out, so no task gets a whole place, and pairs inside that component are never formed.
    """
    rows = (rows.withColumn("blocks", F.ceil(F.col("n") / REGION_ROWS).cast("int"))
            .withColumn("few_blocks", F.ceil((F.col("n") - F.col("n_main")) / REGION_ROWS).cast("int")))
    own = lambda blocks, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(blocks)).cast("int")
    all_of = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = [place, "i", "j", "id", "n_shingles", "component", "outside", *columns]
    members = rows.withColumn("i", own("blocks", 1)).withColumn("j", all_of("few_blocks")).withColumn("outside", F.lit(False))
    outsiders = (rows.where("component != main").withColumn("j", own("few_blocks", 2))
                 .withColumn("i", all_of("blocks")).withColumn("outside", F.lit(True)))
    return members.select(columns).unionByName(outsiders.select(columns))


def _texts_of(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """One ``(id, text)`` for each id of ``rows``."""
    ids = rows.select("id").distinct()
    return maybe_listed(texts, F.col("id"), build_bloom(ids, "id")).join(ids, "id").dropDuplicates(["id"])


def _rest_of_regions(sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between different components wherever a region still holds several.

    Most regions hold one component by now and drop out. Where few rows are outside a region's most frequent
    component, they meet all its rows. These carry longer signatures and their full sets, so a pair is
    confirmed where it is found and only links leave a task. Regions with many such rows, as pages with one
    long footer make them, are left to :func:`_by_rare_shingles`.
    """
    tree = _forest(sets)
    mixed = stored(_several(tree, "region"), "mixed-regions")
    tree = stored(maybe_listed(tree.drop("path"), F.col("region"), build_bloom(mixed, "region")).join(mixed, "region"), "mixed-rows")
    crowded = F.col("n") - F.col("n_main") > REGION_ROWS

    @F.pandas_udf("fine binary, shingles binary")
    def signed(text: pd.Series) -> pd.DataFrame:
        sets = text.map(shingle_set)
        return pd.DataFrame({"fine": sets.map(lambda x: _first_bytes(minima(x, FINE))), "shingles": sets.map(np.ndarray.tobytes)})

    few = tree.where(~crowded)
    fine = _texts_of(few, texts).select("id", signed("text").alias("_signed")).select("id", "_signed.*")
    links = (_dealt(few.join(fine, "id"), "region", ["fine", "shingles"]).groupBy("region", "i", "j")
             .applyInPandas(lambda rows: _across(rows, percent), "src long, dst long").distinct())
    many = stored(tree.where(crowded).select("id").distinct(), "crowded-ids")
    if many.isEmpty():
        return links
    return links.unionByName(_by_rare_shingles(sets.join(many, "id"), texts, percent))


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many of the texts hold a shingle of each of ``COUNTERS`` hashed groups; the size never grows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(shingle_set(text) % np.uint64(COUNTERS), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"counter": at, "n": total[at]})

    found = texts.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[found["counter"]] = found["n"]
    return total


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """A set's rarest shingles, so many that two sets sharing ``percent`` of their union have one in common.

    All sets are ordered alike: by count, then by hash. The part of a set that must meet the other one is
    then at least ``percent`` of it, and can't lie wholly behind the first ones.
    """
    order = np.lexsort((shingles, counts[shingles % np.uint64(len(counts))]))
    return shingles[order[:len(shingles) - (percent * len(shingles) + 99) // 100 + 1]]


def _by_rare_shingles(sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between components, among sets that have one of their rarest shingles in common.

    No link is lost, whatever else the sets share. Shingles that only one component has drop out first, so
    unrelated texts around a common passage never meet.
    """
    texts = stored(_texts_of(sets, texts).select("id", "text"), "crowded-texts")
    counts = _shingle_counts(texts)

    @F.pandas_udf("array<long>")
    def rare(text: pd.Series) -> pd.Series:
        return text.map(lambda x: rarest(shingle_set(x), counts, percent).view(np.int64))

    rows = stored(texts.join(sets.select("id", "component"), "id").select("id", "component", F.explode(rare("text")).alias("shingle")), "rare-shingles")
    shared = stored(_several(rows, "shingle"), "shared-shingles")
    rows = (maybe_listed(rows, F.col("shingle"), build_bloom(shared, "shingle")).join(shared, "shingle")
            .join(sets.select("id", "n_shingles", "brief"), "id"))
    pairs = (_dealt(rows, "shingle", ["brief"]).groupBy("shingle", "i", "j")
             .applyInPandas(_meetings, "a long, b long").distinct())
    return _confirmed(pairs, texts, percent)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share ``percent`` of their union."""
    pairs = stored(pairs, "candidate-pairs")
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    texts = maybe_listed(texts, F.col("id"), build_bloom(ends, "id"))

    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(shingle_set(x), shingle_set(y), percent) for x, y in zip(a, b)], dtype=bool)

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(confirmed("text_a", "text_b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Groups documents linked by five-word shingle sets that share ``percent`` of their union (75 or more).

    Returns one row per input row: the id, ``n_shingles`` (set size), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (the id is its component's).

    1. Documents with equal sets are one class from here on, so copies are never paired.
    2. A forest of 16 sorted orders over 64 minima: neighbours with the longest common path become
       candidates, as deep as each region needs, and so does each region's centre with all its rows.
       Range partitioning cuts large regions anywhere.
    3. Candidates are confirmed on the full sets of their texts and joined into components.
    4. Wherever a region still holds several components, every pair between them is looked at, or where
       they are many, every pair with one of its rarest shingles in common.

    Null, empty and blank texts have no shingles, link with nothing and stand alone. Rows with a
    null id are returned with a null component and take no part. Repeated rows get equal results.
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInPandas(_sign, "id long, n_shingles long, mark1 long, mark2 long, minima binary, brief binary"), "signatures")
    sets = stored(signed.where("n_shingles > 0 and id is not null").groupBy("mark1", "mark2", "n_shingles")
                  .agg(F.min("id").alias("id"), F.first("minima").alias("minima"), F.first("brief").alias("brief")), "shingle-sets")
    order = (_forest(sets).repartitionByRange(shuffle_partitions(spark), "region", "path", "id")
             .sortWithinPartitions("region", "path", "id"))
    order = stored(order.mapInPandas(_neighbours, "a long, b long, region long, score int, size long, centre binary"), "neighbours")
    pairs = order.where("b is not null").select("a", "b").unionByName(_around_centres(_forest(sets), order)).distinct()
    links = stored(_confirmed(pairs, texts, percent), "links")
    grouped = connected_components(links)

    def placed(components: DataFrame) -> DataFrame:
        return (sets.join(components.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))

    more = _rest_of_regions(stored(placed(grouped), "placed-sets"), texts, percent)
    known = grouped.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    found = placed(connected_components(known.unionByName(more))).select("mark1", "mark2", "n_shingles", "component")
    own = F.col("id")
    return (signed.join(found, ["mark1", "mark2", "n_shingles"], "left")
            .select(own.alias(id_col), "n_shingles",
                    F.when(own.isNotNull(), F.coalesce("component", own)).alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
