"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join in built-in expressions only. A line's tokens are
its distinct five-word shingles, rarest first over the corpus; a shorter line
has none and only repeats a line of the same words. Two lines can otherwise
only be similar if they share a token among their first few (prefix filter),
are of similar length, and have enough tokens left behind the shared one
(positional filter). Bit maps of the sets rule out most pairs that differ in too
many tokens; the rest is verified on the whole token sets.

Two different sets of only a few tokens are similar only if one holds just one
token more. Those lines meet by keys of their whole sets, so that the many short
lines of a template don't all meet at the tokens they share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import broadcast_if_small, documents, saved, scratch

SHINGLE_WORDS = 5
#: Tokens are counted in this many buckets to order them by rarity; any common order keeps the join exact.
RARITY_BUCKETS = 1 << 16


def _line_tokens(docs: DataFrame, most: int) -> DataFrame:
    """(doc_id, version, line_no, same, tokens, few) of lines, without tokens for those of fewer than five words.

    ``version`` tells rows with the same doc_id and different texts apart.
    ``same`` is null for blank lines. Lines of up to ``most`` tokens have them in ``few`` as 64-bit
    hashes too, and get ``same`` from their words: many such lines differ in one
    token only, and among very many of them some 32-bit hashes are equal.
    """
    # Splitting at one plain character is much faster than at a class of them.
    text = F.lower("text")
    for space in "\t\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    # Exploding a named column instead would lower and split every text twice, for a filter on its size.
    numbered = F.posexplode(F.split(text, "\n")).alias("line_no", "line")
    # Only empty lines go here; a filter on the words themselves would split every line twice.
    lines = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), numbered).where("line <> ''")
    split = F.array_remove(F.split("line", " "), "")
    key = ["doc_id", "version", "line_no"]
    hashes = F.transform(split, lambda word: F.hash(word))
    tokens = lines.select(*key, "line", _distinct_shingles(hashes, F.hash).alias("tokens"))
    # Few lines need their words again: splitting those once more costs less than passing on the words of all.
    n = F.size("tokens")
    few = F.when(n.between(1, most), _distinct_shingles(split, F.xxhash64))
    same = F.when(n > most, F.xxhash64("tokens")).when(F.size(split) > 0, F.xxhash64(split))
    return tokens.select(*key, same.alias("same"), "tokens", few.alias("few"))


def _distinct_shingles(words: Column, hashed: Callable[..., Column]) -> Column:
    """Distinct hashes of each ``SHINGLE_WORDS`` consecutive words of an array."""
    def shingles(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda word, i: hashed(word, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)])))

    # As the variable of a lambda, the array is computed once a line; written out, once for every word that is looked up.
    return F.get(F.transform(F.array(words), shingles), F.lit(0))


def _rarity(lines: DataFrame) -> Column:
    """Array of the power of two of each token bucket's count, in the upper half of a long."""
    bucket = F.pmod("token", F.lit(RARITY_BUCKETS)).alias("bucket")
    counts = dict(lines.select(F.explode("tokens").alias("token")).groupBy(bucket).count().collect())
    text = " ".join(str(counts.get(k, 0).bit_length() << 32) for k in range(RARITY_BUCKETS))
    return F.split(F.lit(text), " ").cast("array<long>")


def _prefix_length(n: Column, percent: int) -> Column:
    """Tokens that a set of n shares at least one of with any set similar to it."""
    return (n - F.ceil(n * percent / 100) + 1).cast("int")


def _overlap_needed(a: Column, b: Column, percent: int) -> Column:
    """Comparison form of Jaccard: similar when (100 + percent) * overlap >= percent * (a + b)."""
    return percent * (a + b)


def _parity(tokens: str) -> list[Column]:
    """Two 64-bit maps of a token set; each token flips one bit of one of them."""
    def flipped(half: int) -> Column:
        mine = F.filter(tokens, lambda t: F.getbit(t, F.lit(6)) == half)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), t)))

    return [flipped(0).alias("even"), flipped(1).alias("odd")]


def _few_differences(percent: int) -> Column:
    """Whether x and y can be similar by their parity maps, which differ in no more bits than the sets do in tokens."""
    bits = F.bit_count(F.col("x.even").bitwiseXOR(F.col("y.even"))) + F.bit_count(F.col("x.odd").bitwiseXOR(F.col("y.odd")))
    return (100 + percent) * bits <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of members x and y of one token that x follows and whose lengths and places leave room for enough overlap."""
    reach = F.least("x.i", "y.i") + F.least(F.col("x.n") - F.col("x.i"), F.col("y.n") - F.col("y.i"))
    return pairs.where(
        (F.col("y.place") < F.col("x.place"))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & ((100 + percent) * reach >= _overlap_needed(F.col("x.n"), F.col("y.n"), percent))
    ).select(F.col("x.same").alias("later"), F.col("y.same").alias("earlier")).distinct()


def _verified(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Lines of (later, earlier) pairs whose whole token sets are similar enough."""
    a = tokens.select(F.col("same").alias("later"), F.col("tokens").alias("t1"))
    b = tokens.select(F.col("same").alias("earlier"), F.col("tokens").alias("t2"))
    overlap = F.size(F.array_intersect("t1", "t2"))
    return (
        pairs.join(a, "later")
        .join(b, "earlier")
        .where((100 + percent) * overlap >= _overlap_needed(F.size("t1"), F.size("t2"), percent))
        .select(F.col("later").alias("same"))
        .distinct()
    )


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, version, cut): numbers of each text's lines that an earlier line is similar to.

    Lines are ordered by doc_id, version and line number and judged on the
    input, not on what is left of it.
    """
    with scratch(docs.sparkSession, "line_dedup") as save:
        every = save(_line_tokens(docs, _largest_short(percent) + 1)).where("same is not null")
        place = F.struct("doc_id", "version", "line_no")
        first = save(every.groupBy("same").agg(F.min(place).alias("place"), F.count("*").alias("copies")))
        copied, first = first.where("copies > 1").drop("copies"), first.drop("copies")

        short = save(_repeated_short(every, percent, save))
        lines = every.where(F.size("tokens") > _largest_short(percent))
        rarity = _rarity(lines)
        # No token is null, but Spark only sorts plain numbers, which is much faster, if it knows that.
        by_rarity = F.sort_array(
            F.transform("tokens", lambda t: F.coalesce(F.get(rarity, t.bitwiseAND(F.lit(RARITY_BUCKETS - 1))) + t, F.lit(0).cast("long")))
        )
        n = F.size("tokens")
        prefixes = save(lines.select("same", n.alias("n"), F.slice(by_rarity, F.lit(1), _prefix_length(n, percent)).alias("prefix")))
        members = prefixes.select("same", "n", F.posexplode("prefix").alias("i", "token"))
        shared = members.groupBy("token").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high")
        members = members.join(broadcast_if_small(save(shared.select("token")), F.lit(16)), "token").distinct()
        members = save(members.join(first, "same"))

        # Most repeats are similar to the earliest line that shares a token; only the others meet all earlier lines.
        earliest = members.groupBy("token").agg(F.min(F.struct("place", "same", "n", "i")).alias("y")).select("token", "y.*")
        stars = save(_possible(members.alias("x").join(earliest.alias("y"), "token"), percent))
        ends = save(stars.select("later").union(stars.select("earlier")).distinct().withColumnRenamed("later", "same"))
        found = save(_verified(stars, _tokens_of(lines, first, ends, save), percent))
        left = members.join(broadcast_if_small(found, F.lit(16)), "same", "left_anti")
        met = left.select("token").distinct().join(members, "token").select("same").distinct()
        parities = save(_tokens_of(lines, first, met, save, *_parity("tokens")))
        left, others = (rows.join(broadcast_if_small(parities, F.lit(24)), "same") for rows in (left, members))
        pairs = _possible(left.alias("x").join(others.alias("y"), "token").where(_few_differences(percent)), percent)
        pairs = save(pairs.join(stars, ["later", "earlier"], "left_anti"))
        ends = save(pairs.select("later").union(pairs.select("earlier")).distinct().withColumnRenamed("later", "same"))
        found = found.union(_verified(pairs, _tokens_of(lines, first, ends, save), percent)).union(short)

        judged = every.select("doc_id", "version", "line_no", "same")
        copies = judged.join(broadcast_if_small(copied, F.lit(40)), "same").where(F.col("place") < place).drop("place")
        later = copies.union(judged.join(broadcast_if_small(save(found), F.lit(16)), "same", "left_semi"))
        return saved(later.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("cut")), "line_dedup")


def _largest_short(percent: int) -> int:
    """Tokens up to which a set is only similar to itself and to sets with one token more."""
    return (2 * percent - 1) // (100 - percent) if percent < 100 else 1 << 30


def _repeated_short(lines: DataFrame, percent: int, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``same`` of lines that are similar to an earlier one, where one of the two is short."""
    n, most = F.size("few"), _largest_short(percent)
    place = F.struct("doc_id", "version", "line_no")
    sets = lines.where("few is not null").groupBy("same", F.sort_array("few").alias("few")).agg(F.min(place).alias("place"))
    whole = F.when(n <= most, F.array(F.xxhash64("few")))
    less = F.when(100 * (n - 1) >= percent * n, F.transform("few", lambda t: F.xxhash64(F.array_remove("few", t))))
    keys = save(
        sets.select("same", "place", F.lit(True).alias("whole"), F.explode(whole).alias("key"))
        .unionByName(sets.select("same", "place", F.lit(False).alias("whole"), F.explode(less).alias("key")))
    )
    first = keys.groupBy("key").agg(
        F.min(F.when(F.col("whole"), F.col("place"))).alias("first_whole"), F.min("place").alias("first"), F.count("*").alias("n")
    )
    # Sets that lack a token are similar to the whole set of that key, and not to each other.
    earlier = F.when(F.col("whole"), F.col("first")).otherwise(F.col("first_whole"))
    met = keys.join(save(first.where("n > 1")), "key")
    return met.where(earlier < F.col("place")).select("same").distinct()


def _tokens_of(
    lines: DataFrame, first: DataFrame, wanted: DataFrame, save: Callable[[DataFrame], DataFrame], *columns: Column | str
) -> DataFrame:
    """``same`` and ``columns`` (tokens, if none are given) of the first line of each wanted token list."""
    wanted = broadcast_if_small(save(first.join(wanted, "same").select("same", "place.*")), F.lit(40))
    keys = ["same", "doc_id", "version", "line_no"]
    return lines.join(wanted, keys, "left_semi").select("same", *(columns or ["tokens"])).dropDuplicates(["same"])


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with such lines cut out of ``text``, and counts n_lines and n_removed.

    Blank lines always stay; lines of fewer than five words go if an earlier line
    has the same words. Null texts stay null with 0 lines. Rows without a doc_id keep their text and
    count as nobody's earlier line; equal rows are not compared with each other.
    Other columns stay, except earlier n_lines and n_removed, which are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    cut = repeated_lines(docs.select("doc_id", "text"), percent)
    cut = cut.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("cut").alias("_cut"))
    joined = docs.join(
        broadcast_if_small(cut, 32 + 4 * F.size("_cut")),
        (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")),
        "left",
    )
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_cut", i)), "\n")
    return joined.select(
        *[F.when(F.col("_cut").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.when(F.col("text").isNotNull(), F.size(lines)), F.lit(0)).alias("n_lines"),
        F.coalesce(F.when(F.col("_cut").isNotNull(), F.size("_cut")), F.lit(0)).alias("n_removed"),
    )


def corpus_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones."""
    return without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
