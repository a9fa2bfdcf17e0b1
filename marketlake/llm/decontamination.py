"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question asked again
with other values keeps its template.  Windows of the canonical words of all
documents are hash-joined with those of the benchmark, which tells where an item
may lie in a document; there the two are compared word by word.  Where
placeholders are matched, each name of the question must stand for one name of
the document throughout, and a number for one number where it counts the same;
otherwise the likeness is accidental.  Everything runs
as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import column, small_side

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|yards|yard|miles|mile|mg|g|kg|grams|gram|tons|ton|pounds|pound|ounces|ounce|ml|l|litres|liters|gallons|gallon"
    "|seconds|second|minutes|minute|hours|hour|days|day|weeks|week|months|month|years|year|percent|degrees|degree|dollars|dollar|euros|euro|cents|cent"
    "|volts|watts|joules|newtons|meters|metres|meter|metre"
)
#: Words that often begin a sentence and are no names.
STARTERS = (
    "The|An|This|That|These|Those|There|Then|Than|Here|Now|He|She|It|We|You|They|His|Her|Its|Our|Your|Their|My|What|Which|Who|Whom|Whose|When|Where|Why|How"
    "|If|In|On|At|By|For|From|To|Of|Off|With|Without|Within|Into|Over|Under|Up|Down|Out|About|Above|Below|Between|Among|Through|During|Before|After|Since|Until"
    "|And|Or|But|Nor|So|Yet|As|Because|Although|Though|While|Whereas|Unless|Whether|However|Therefore|Thus|Hence|Also|Moreover|Furthermore|Finally|First|Second|Third|Next|Last|Later"
    "|Is|Are|Was|Were|Be|Been|Do|Does|Did|Has|Have|Had|Can|Could|Would|Should|Shall|Must|Might|Not|No|Yes|All|Any|Both|Each|Every|Either|Neither|Some|Many|Much|More|Most|Few|Several|Other|Another|Such|Only"
    "|One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|Suppose|Assume|Given|Let|Find|Calculate|Compute|Determine|Solve|Show|Prove|Explain|Describe|Consider|Write|Choose|Select|Question|Answer"
)
#: Capitalised words inside a sentence, and also those that begin one unless they are common there.
INNER_NAMES = r"\p{Lu}(?<=[\p{Ll}0-9,;:] .)\p{Ll}+"
NAMES = rf"(?=\p{{Lu}})(?:(?<=[\p{{Ll}}0-9,;:] )|(?<![\p{{L}}0-9])(?!(?:{STARTERS})(?!\p{{L}})))\p{{Lu}}\p{{Ll}}+"
#: Words of a window; one that is looked up needs some words that are not placeholders.
WINDOW = 5
LEAST_WORDS = 3
#: A passage counts from so many words on, or if it is the whole item.
PASSAGE_WORDS = 13
_PUNCTUATION = r"[!-/:-@\[-`{-~]+"


def _tokens(text: Column) -> Column:
    """Words between white space, without ASCII punctuation."""
    for space in "\n\t\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    bare = F.regexp_replace(text, _PUNCTUATION, "")
    return F.array_remove(F.split(bare, " "), "")


def _template(text: Column, names: str = NAMES) -> Column:
    """The tokens of `_tokens`, in lower case and with placeholders."""
    text = F.regexp_replace(text, names, NAME)
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/-][0-9]+)*", NUMBER)
    text = F.regexp_replace(text, rf"{NUMBER} (?:{UNITS})\b", f"{NUMBER} {UNIT}")
    return _tokens(F.lower(text))


def _windows(words: Column) -> Column:
    """Hashes of all windows of a template."""
    size = F.size(words)
    return F.when(size >= WINDOW, F.transform(F.sequence(F.lit(1), size - WINDOW + 1), lambda k: F.xxhash64(F.slice(words, k, WINDOW))))


def _lookup_keys(asked: DataFrame, template: str) -> DataFrame:
    """(item_id, item_words, q, key) of the windows with enough plain words to be looked up."""
    return (
        asked.select("item_id", "item_words", template, F.posexplode(_windows(F.col(template))).alias("q", "key"))
        .where(_plain_words(F.slice(template, F.col("q") + 1, WINDOW)) >= LEAST_WORDS)
        .select("item_id", "item_words", "q", "key")
    )


def _plain_words(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: ~w.isin(NAME, NUMBER, UNIT)))


def _same_word(k: Column) -> Column:
    """Whether word k of the item and the one at its place in the document are the same, or the same placeholder."""
    at = k - F.col("lead")
    same = (F.get("template", k) == F.get("their_template", at)) | (F.get("tokens", k) == F.get("their_tokens", at))
    return F.coalesce(same, F.lit(False))


def _with_slots(aligned: DataFrame) -> DataFrame:
    """Add `slots`, the placeholders under the hits with enough plain words: place, what they stand for in both texts, and `key`.

    A name or unit has to stand for the same throughout.  The same number may
    count different things, so it only has to where the next word is the same too.
    """
    telling = F.filter("hits", lambda q: _plain_words(F.slice("template", q + 1, WINDOW)) >= LEAST_WORDS)
    places = F.array_distinct(F.flatten(F.transform(telling, lambda q: F.sequence(q, q + WINDOW - 1))))
    held = F.filter(places, lambda k: F.get("template", k).isin(NAME, NUMBER, UNIT))
    counted = lambda k: F.when(F.get("template", k) == NUMBER, F.coalesce(F.get("template", k + 1), F.lit(""))).otherwise("")
    slot = lambda k: F.struct(
        k.alias("place"), (F.get("template", k) == NUMBER).alias("number"), F.concat_ws(" ", F.get("tokens", k), counted(k)).alias("key"),
        F.get("their_tokens", k - F.col("lead")).alias("given"),
    )
    return aligned.withColumn("slots", F.transform(held, slot))


def _contradictions() -> Column:
    """The slots whose key stands for several values in the document."""
    return F.filter("slots", lambda x: F.exists("slots", lambda y: (x["key"] == y["key"]) & (x["given"] != y["given"])))


def _longest_passage(hits: str, percent: int) -> Column:
    """(n_words, similarity) of the longest stretch between two hits of which at least `percent` of the windows are hits.

    From hit i to hit j that is 100 (j - i + 1) >= percent (q_j - q_i + 1), so a
    balance of 100 i - percent q_i for each hit tells which ends suit a start.
    """
    hit = lambda q, i: F.struct(q.alias("q"), i.alias("i"), (i * 100 - q * percent).alias("balance"))
    numbered = F.transform(hits, hit)
    last = lambda s: F.element_at(F.filter(numbered, lambda e: e["balance"] >= s["balance"] - (100 - percent)), -1)
    ends = F.transform(numbered, lambda s: F.struct(s.alias("s"), last(s).alias("e")))
    windows = lambda x: x["e"]["q"] - x["s"]["q"] + 1
    measured = lambda x: F.struct((windows(x) + WINDOW - 1).alias("n_words"), ((x["e"]["i"] - x["s"]["i"] + 1) / windows(x)).alias("similarity"))
    return F.array_max(F.transform(ends, measured))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str, percent: int = 80) -> DataFrame:
    """(id, item_id, similarity, n_words) of every document that holds a passage of a benchmark item.

    A passage spans at least PASSAGE_WORDS words of the item, or all of it, and at
    least `percent` of its windows occur at one place of the document, give or take
    what was put in or left out.  The longest passage is returned.  Rows without an
    id or text, and items without a window of LEAST_WORDS plain words, match nothing.
    """
    texts = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col).cast("string").alias("text")).where("id is not null")
    asked = (
        items.select(column(items, item_col).cast("long").alias("item_id"), column(items, item_text_col).cast("string").alias("text"))
        .where("item_id is not null")
        .select("item_id", _template(F.col("text")).alias("template"), _template(F.col("text"), INNER_NAMES).alias("literal"), _tokens(F.lower("text")).alias("tokens"))
        .withColumn("item_words", F.size("template"))
        .where(F.col("item_words") >= WINDOW)
        .checkpoint()
    )
    # A copy may have the first word of a sentence in small letters.
    keys = _lookup_keys(asked, "template").union(_lookup_keys(asked, "literal")).distinct().checkpoint()
    templates = texts.select("id", _template(F.col("text")).alias("template"))
    windows = templates.select("id", F.posexplode(_windows(F.col("template"))).alias("p", "key"))
    places = (
        windows.join(small_side(keys), "key").select("id", "item_id", "item_words", (F.col("p") - F.col("q")).alias("shift")).distinct().checkpoint()
    )

    # The part of the document that lies under the item; `lead` words of the item stand before the document's start.
    lead, start = F.greatest(-F.col("shift"), F.lit(0)), F.greatest("shift", F.lit(0)) + 1
    under = lambda words: F.slice(words, start, F.greatest(F.col("item_words") - lead, F.lit(0)))
    given = texts.join(small_side(places.select("id").distinct().checkpoint()), "id", "left_semi").select(
        "id", _template(F.col("text")).alias("words"), _tokens(F.lower("text")).alias("values")
    )
    aligned = (
        places.join(given, "id")
        .select("id", "item_id", "shift", lead.alias("lead"), under("words").alias("their_template"), under("values").alias("their_tokens"))
        .join(small_side(asked, 50_000), "item_id")
        .withColumn("same", F.transform(F.sequence(F.lit(0), F.col("item_words") - 1), _same_word))
        .checkpoint()  # what follows looks at the same words many times
        .withColumn("hits", F.filter(F.sequence(F.lit(0), F.col("item_words") - WINDOW), lambda q: ~F.array_contains(F.slice("same", q + 1, WINDOW), False)))
        .checkpoint()
    )
    # A few numbers that contradict each other only cost the windows over them; names or many numbers make the likeness accidental.
    covered = lambda q: F.exists("against", lambda x: (x["place"] >= q) & (x["place"] < q + WINDOW))
    aligned = (
        _with_slots(aligned)
        .withColumn("against", _contradictions())
        .where(F.forall("against", lambda x: x["number"]) & (F.size("against") * 4 <= F.size("slots")))
        .select("id", "item_id", "item_words", "shift", F.filter("hits", lambda q: ~covered(q)).alias("hits"))
    )

    # Words put in or left out move the rest of a passage, by less than the item's length.
    in_order = Window.partitionBy("id", "item_id").orderBy("shift")
    apart = (F.col("shift") - F.lag("shift").over(in_order) > F.col("item_words")).cast("int")
    passages = (
        aligned.withColumn("apart", F.coalesce(apart, F.lit(0)))
        .withColumn("place", F.sum("apart").over(in_order))
        .groupBy("id", "item_id", "place")
        .agg(F.max("item_words").alias("item_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"))
        .checkpoint()
        .withColumn("least", F.least(F.lit(PASSAGE_WORDS), "item_words"))
        .where(F.size("hits") * 100 >= percent * (F.col("least") - WINDOW + 1))
        .select("id", "item_id", "least", _longest_passage("hits", percent).alias("best"))
        .where("best.n_words >= least")
    )
    return passages.groupBy("id", "item_id").agg(F.max("best").alias("best")).select("id", "item_id", "best.similarity", "best.n_words")
