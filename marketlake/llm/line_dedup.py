"""Repeated lines, exact or one word apart, by a deletion-neighbourhood join.

Two lines are one word apart when a word replaced, added or left out turns one
into the other.  Every line therefore emits hashed keys of itself with each word
left out, equal keys are joined, and the word edit distance is verified.  A key
names the deleted place for replacements, so all lines that share it are alike
and one row each is enough, not all pairs; for additions a key leads from the
longer lines to the one shorter line.

A line goes only if an earlier line that stays is like it.  This is settled in
rounds: a line without an undecided earlier neighbour stays, and its neighbours
go.  There are as many rounds as the longest chain of lines that wait for each
other, and each one handles only what is still undecided.

Lines that share neither half with another line can have no neighbour (one edit
leaves a half intact) and emit no variants.  Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import column, small_side

#: Bits of a line's number, and of the mark that tells texts with the same id apart.
_LINE_BITS, _MARK_BITS = 31, 28


def _hash(*parts: Column) -> Column:
    """40 bits, so sums over the words of a line cannot overflow."""
    return F.shiftright(F.xxhash64(*parts), 24)


def _document(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """(at, mark): where a document stands, and a mark of its text for ids that several texts share.

    Rows without an id stand last, in the order of a hash of their text.
    """
    text = F.xxhash64(column(docs, text_col).cast("string"))
    last = F.lit(1 << 62) + F.shiftrightunsigned(text, 2)
    return [F.coalesce(column(docs, id_col).cast("long"), last).alias("at"), text.bitwiseAND(F.lit((1 << _MARK_BITS) - 1)).alias("mark")]


def _with_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(at, spot, line, n): `spot` joins the text's mark and the line number, `n` counts the words."""
    lines = docs.select(*_document(docs, id_col, text_col), F.posexplode(F.split(column(docs, text_col).cast("string"), "\n")).alias("line_no", "line"))
    spot = F.shiftleft("mark", _LINE_BITS) + F.col("line_no")
    return lines.select("at", spot.alias("spot"), "line", (_count("line", " ") + 1).alias("n"))


def _place() -> Column:
    """A line's position in the corpus as one number, which aggregates sort by without objects."""
    return (F.col("at").cast("decimal(20,0)") * F.lit(1 << (_LINE_BITS + _MARK_BITS)) + F.col("spot")).cast("decimal(38,0)")


def _count(text: str, mark: str) -> Column:
    """How often a single character occurs."""
    return (F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit(mark), F.lit("")))).cast("int")


def _identity() -> list[Column]:
    return [F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")]


def _variants(lines: DataFrame) -> DataFrame:
    """(first, key, role): hashed keys of every line and of all its one-word deletions.

    A key sums the hashes of the remaining words, and of their places or of the
    remaining pairs of neighbours, so each deletion costs the same whatever the
    length of the line.  Keys for additions also name the half that stays intact.
    """
    empty = F.array(F.lit(""))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)
    pair = lambda x, y: _hash(F.lit("2"), x, y)
    words, n = F.col("words"), F.size("words")
    halves = ["h0_first", "h0_last", "h1_first", "h1_last"]
    hashed = lines.select(
        "first",
        n.alias("n"),
        *halves,
        F.transform(words, lambda w: _hash(w)).alias("own"),
        F.transform(words, lambda w, k: _hash(k, w)).alias("placed"),
        F.zip_with(F.concat(empty, words), F.concat(words, empty), pair).alias("pairs"),
        F.zip_with(F.concat(empty, F.slice(words, F.lit(1), n - 1)), F.concat(F.slice(words, F.lit(2), n), empty), pair).alias("bridge"),
    ).checkpoint()
    summed = hashed.withColumns({"bag": total("own"), "order": total("placed"), "links": total("pairs")})
    sides = F.explode(F.array("h0_first", "h0_last")).alias("half")
    whole = summed.select("first", "n", "bag", "links", sides).select(
        "first", F.xxhash64(F.lit("delete"), "n", "bag", "links", "half").alias("key"), F.lit("shorter").alias("role")
    )
    places = F.arrays_zip(
        "own", "placed", F.slice("pairs", F.lit(1), F.col("n")).alias("before"), F.slice("pairs", F.lit(2), F.col("n")).alias("after"), "bridge"
    )
    rest, gap = F.col("bag") - F.col("w.own"), F.col("links") - F.col("w.before") - F.col("w.after") + F.col("w.bridge")
    intact = F.when(F.col("k") >= F.floor((F.col("n") - 1) / 2), F.col("h1_first")).otherwise(F.col("h1_last"))
    without = F.array(
        F.struct(F.xxhash64(F.lit("replace"), "n", "k", rest, F.col("order") - F.col("w.placed")).alias("key"), F.lit("replace").alias("role")),
        F.struct(F.xxhash64(F.lit("delete"), F.col("n") - 1, rest, gap, intact).alias("key"), F.lit("longer").alias("role")),
    )
    deleted = summed.select("first", "n", "bag", "order", "links", "h1_first", "h1_last", F.posexplode(places).alias("k", "w"))
    return whole.union(deleted.select("first", F.explode(without).alias("v")).select("first", "v.key", "v.role")).checkpoint()


def _one_word_apart(x: str, y: str) -> Column:
    """Whether two different word arrays are a single insertion, deletion or replacement apart."""
    x, y = F.col(x), F.col(y)
    longer, shorter = F.when(F.size(x) >= F.size(y), x).otherwise(y), F.when(F.size(x) >= F.size(y), y).otherwise(x)
    differs = F.zip_with(longer, shorter, lambda a, b: ~a.eqNullSafe(b))
    place = F.array_position(differs, True).cast("int")
    tail = lambda words, start: F.slice(words, start, F.size(longer))
    return F.when(
        F.size(x) == F.size(y), tail(longer, place + 1) == tail(shorter, place + 1)
    ).otherwise((F.size(longer) == F.size(shorter) + 1) & (tail(longer, place + 1) == tail(shorter, place)))


def _alike(texts: DataFrame) -> DataFrame:
    """(hub, tag, member): groups of lines that are all one word apart from each other.

    `texts` holds the words of each distinct line.  Lines that differ at one place
    make one group; a line and a longer one make a group of two.
    """
    variants = _variants(texts)
    is_role = lambda role: F.col("role") == role
    shared = (
        variants.groupBy("key")
        .agg(F.min(F.when(is_role("replace"), F.col("first"))).alias("hub"), F.count(F.lit(1)).alias("n"), F.min("role").alias("a"), F.max("role").alias("b"))
        .where("n > 1 and (hub is not null or a <> b)")
        .checkpoint()
    )
    shorter = variants.where(is_role("shorter")).join(small_side(shared.where("hub is null").select("key")), "key").select("key", F.col("first").alias("hub"))
    hubs = shared.where("hub is not null").select("key", "hub").union(shorter).checkpoint()
    tag = F.when(is_role("replace"), F.col("key").cast("decimal(38,0)")).otherwise(F.col("first"))
    pairs = variants.where(~is_role("shorter")).join(small_side(hubs), "key").where("hub <> first").select("first", "hub", tag.alias("tag")).distinct()
    near = (
        pairs.join(texts.select("first", "words"), "first")
        .join(texts.select(F.col("first").alias("hub"), F.col("words").alias("theirs")), "hub")
        .where(_one_word_apart("words", "theirs"))
        .select("hub", "tag", "first")
        .checkpoint()
    )
    return near.select("hub", "tag", F.col("first").alias("member")).union(near.select("hub", "tag", "hub").distinct())


def _near_repeats(groups: DataFrame) -> DataFrame:
    """(first): the lines that share a group with an earlier line that stays."""
    gone = groups.select(F.col("member").alias("first")).limit(0)
    while True:
        leaders = groups.groupBy("hub", "tag").agg(F.min("member").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        groups = groups.join(leaders, ["hub", "tag"]).checkpoint()
        if groups.isEmpty():
            return gone
        # A line that leads all its groups waits for no other.
        stay = groups.groupBy("member").agg(F.min("leader").alias("leader")).where("leader = member").select("leader").checkpoint()
        go = groups.where("member <> leader").join(small_side(stay), "leader").select(F.col("member").alias("first")).distinct().checkpoint()
        gone = gone.union(go)
        decided = stay.select(F.col("leader").alias("member")).union(go.select("first"))
        groups = groups.drop("leader").join(small_side(decided), "member", "left_anti")


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int = 5) -> DataFrame:
    """(at, mark, line_no) of every line that repeats an earlier line that stays, exactly or but for one word.

    `at` is the document's id and `mark` tells different texts with the same id
    apart.  Earlier means a smaller id, then mark, then line number.  Exact repeats
    count for every line that is not blank; only lines of at least `min_words` words
    (parts between single spaces) are compared but for one word.
    """
    lines = _with_lines(docs, id_col, text_col).where(F.col("line").rlike(r"[^\s\p{Z}]"))
    # The shorter of two neighbours has n or n - 1 words; half of either marks an intact half.
    halves = {"h0": F.floor(F.col("n") / 2).cast("int"), "h1": F.floor((F.col("n") - 1) / 2).cast("int")}
    half = lambda h: F.expr(f"substring_index(line, ' ', {h})")
    lines = lines.withColumns(halves)
    keys = {f"{h}_first": F.xxhash64(F.lit("first"), h, half(h)) for h in halves}
    keys |= {f"{h}_last": F.xxhash64(F.lit("last"), h, half("-" + h)) for h in halves}
    long = F.col("n") >= min_words
    known = lines.select("at", "spot", *_identity(), *[F.when(long, e).alias(k) for k, e in keys.items()]).checkpoint()
    distinct = (
        known.groupBy("a", "b")
        .agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("n"), *[F.any_value(k).alias(k) for k in keys])
        .checkpoint()
    )

    halved = distinct.where("h0_first is not null").select("a", "b", F.explode(F.array_distinct(F.array(*keys))).alias("half"))
    shared = halved.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    suspects = halved.join(shared, "half", "left_semi").select("a", "b").distinct().checkpoint()
    texts = (
        lines.select("at", "spot", "line", *halves)
        .withColumn("first", _place())
        .join(small_side(distinct.join(suspects, ["a", "b"]).select("first").checkpoint()), "first")
        .select("first", F.split("line", " ").alias("words"), *[e.alias(k) for k, e in keys.items()])
        .dropDuplicates(["first"])
        .checkpoint()
    )
    near = _near_repeats(_alike(texts)).withColumn("near", F.lit(True))
    repeats = distinct.select("a", "b", "first", "n").join(near, "first", "left").where("n > 1 or near").select("a", "b", "first", "near")
    return (
        known.select("at", "spot", "a", "b")
        .join(repeats, ["a", "b"])
        .where(F.col("near") | (_place() > F.col("first")))
        .select("at", F.shiftright("spot", _LINE_BITS).alias("mark"), F.col("spot").bitwiseAND(F.lit((1 << _LINE_BITS) - 1)).cast("int").alias("line_no"))
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str, text_col: str, min_words: int = 5, counts: tuple[str, str] = ("n_lines", "n_removed")
) -> DataFrame:
    """The documents with repeated lines taken out of their text, the earliest of each kept.

    Adds the number of lines and of removed lines under the names in `counts`, in
    place of columns of those names.  Null texts stay null (with no lines) and other
    columns are unchanged.  Rows that repeat both id and text count as one
    document; other texts with that id, or without one, are documents of their own.
    """
    names = [c for c in docs.columns if c not in counts]
    removed = (
        repeated_lines(docs, id_col, text_col, min_words).distinct().groupBy("at", "mark").agg(F.collect_list("line_no").alias("removed")).checkpoint()
    )
    text = column(docs, text_col)
    packed = docs.select(F.struct(*[column(docs, c) for c in names]).alias("row"), *_document(docs, id_col, text_col), text.cast("string").alias("text"))
    joined = packed.join(small_side(removed, 500_000), ["at", "mark"], "left").withColumn("n_lines", F.coalesce(_count("text", "\n") + 1, F.lit(0)))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), "removed")
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n"))
    row = F.col("row")
    return joined.select(
        *[(left if c == text_col else row.getField(c)).alias(c) for c in names],
        F.col("n_lines").alias(counts[0]),
        F.coalesce(F.size("removed"), F.lit(0)).alias(counts[1]),
    )
