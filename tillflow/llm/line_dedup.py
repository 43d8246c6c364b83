"""Remove lines that repeat an earlier line, exactly or with few words changed.

Lines are compared word by word. Equal lines meet by their hash. For lines of ten
words or more, one word may be added, missing or different:

1. Two such lines share their first or their last half. Only lines that share a half
   with another line go on; no link is lost.
2. Each of these emits its deletion neighbourhood: the line without its first word,
   without its second, and so on, each as a hash.
3. Lines with equal hashes are joined: two shortened lines that lack the word at one
   place, or a shortened line and a whole one. Each line is joined with the earliest
   of its partners only, so a group of any size gives one row for each member.
4. The words of both lines confirm the link.

Lines of 40 words or more may differ in one word of 20. They are cut into
segments where a word ends in certain characters, so a changed word alters at most two
segments of each line. Of two such lines with k changes, the 2k + 1 longest segments of
one and of the other have one in common, unless both lines have no more than 2k segments;
such lines use their runs of three words as well, of which a changed word alters three.
Lines that share one of these are compared by their number of words and by a sketch
of 64 bits, of which a changed word flips two at most. No link is lost. What remains is
compared word by word: first with the earliest line that has the same segment, and only lines
that have no link then with all others.

Earlier means a smaller document id, then a smaller line number. Only built-in
column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import stored

LINE = ["key", "check"]
#: Words of a line for each one that may change, beyond the first.
PER_EDIT = 20
#: Bytes of the shortest segment that counts; shorter ones are too common.
LEAST_SEGMENT = 8
#: A segment ends with a word that ends in one of these.
SEGMENT_ENDS = "esa."


def words(line: Column) -> Column:
    """The words of a line; most lines hold no white space but spaces, which split faster."""
    other = F.lit(False)
    for space in "\t\v\f\r":
        other = other | F.contains(line, F.lit(space))
    found = F.when(other, F.split(line, r"[\x20\x09-\x0D]+")).otherwise(F.split(line, " "))
    return F.array_remove(found, "")


def edits_allowed(n: Column) -> Column:
    """How many words may change in a long line of ``n`` words."""
    return F.floor(n / PER_EDIT).cast("int")


def ranked(part: Column) -> Column:
    """A hash that sorts longer parts of a line first, since fewer lines have them."""
    rank = F.lit(255) - F.least(F.octet_length(part), F.lit(255))
    return F.shiftleft(rank.cast("long"), 55).bitwiseXOR(F.shiftrightunsigned(F.xxhash64(part), 9))


def line_segments(words: Column) -> Column:
    """The ranked segments of a line."""
    counts = lambda part: (F.octet_length(part) >= LEAST_SEGMENT) & F.contains(part, F.lit(" "))
    text = F.array_join(words, " ")
    for end in SEGMENT_ENDS:
        text = F.replace(text, F.lit(f"{end} "), F.lit(f"{end}\n"))
    segments = F.filter(F.split(text, "\n"), counts)
    return F.sort_array(F.transform(segments, ranked))


def line_marks(words: Column, segments: Column) -> Column:
    """Parts of a long line, of which two lines with few changed words share one."""
    most = edits_allowed(F.size(words))
    three = lambda at: F.xxhash64(F.slice(words, at, 3))
    runs = F.sort_array(F.transform(F.sequence(F.lit(1), F.size(words) - 2), three))
    few = F.concat(segments, F.slice(runs, 1, 3 * most + 1))
    enough = F.size(segments) > 2 * most
    return F.array_distinct(F.when(enough, F.slice(segments, 1, 2 * most + 1)).otherwise(few))


def line_sketch(words: Column) -> Column:
    """64 bits, each telling whether an odd number of words has its hash."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(word), F.lit(64)))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def split_lines(documents: DataFrame, least_words: int) -> DataFrame:
    """Every line with a word: its place, a hash in two parts, keys of its halves, and what compares long ones."""
    lines = documents.select(
        F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    found = lines.select("doc_id", "line_no", words(F.col("line")).alias("words"))
    n = F.size("words")
    is_long = n >= 2 * PER_EDIT
    found = found.filter(n > 0).withColumn("segments", F.when(is_long, line_segments(F.col("words"))))
    def half(longer: Column, of_end: int) -> Column:
        # The half that a line shares with one of its own length, or one word longer. Both
        # are the same for a line of an even length.
        size = F.floor(longer / 2).cast("int")
        start = n - size + 1 if of_end else F.lit(1)
        return F.xxhash64(F.lit(of_end), F.slice("words", start, size))

    halves = F.array_distinct(
        F.array(*(half(n + more, of_end) for more in (0, 1) for of_end in (0, 1)))
    )
    long = F.struct(
        n.alias("n"),
        line_sketch(F.col("words")).alias("sketch"),
        line_marks(F.col("words"), F.col("segments")).alias("marks"),
    )
    return found.select(
        F.struct("doc_id", "line_no").alias("place"),
        F.xxhash64("words").alias("key"),
        F.hash("words").alias("check"),
        F.when(n >= least_words, halves).alias("halves"),
        F.when(is_long, long).alias("long"),
    )


def line_words(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the lines at ``places``, and whether any of these was found ``by_half``."""
    wanted = places.groupBy(F.col("place.doc_id").alias("owner"))
    wanted = wanted.agg(F.collect_list(F.struct("place.line_no", "by_half")).alias("numbers"))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("owner"))).select(
        "doc_id", F.split("text", "\n").alias("lines"), "numbers"
    )
    chosen = chosen.select("doc_id", "lines", F.inline("numbers")).select(
        F.struct("doc_id", "line_no").alias("place"),
        "by_half",
        words(F.get("lines", F.col("line_no"))).alias("words"),
    )
    return chosen.groupBy("place").agg(F.min("words").alias("words"), F.max("by_half").alias("by_half"))


def lines_with_shared_half(firsts: DataFrame) -> DataFrame:
    """Places of distinct lines that have a half in common with another one."""
    halves = firsts.select(F.col("first").alias("place"), F.explode("halves").alias("half"))
    lines = F.count("*").over(Window.partitionBy("half"))
    return halves.select("place", lines.alias("lines")).filter("lines > 1").select("place")


def changed_lines(chosen: DataFrame) -> DataFrame:
    """Places of distinct lines one word away from an earlier one, and that one's place.

    ``chosen`` has the words of the lines that may be.
    """
    # A line's hash is the exclusive or of its words' hashes, each with the word's place. A
    # running one gives the hash without each word: later words move up by one place.
    every = Window.partitionBy("place")
    so_far = every.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = chosen.select("place", F.size("words").alias("n"), F.posexplode("words"))
    each = each.select(
        "place",
        "n",
        F.col("pos").alias("at"),
        F.xxhash64("col", "pos").alias("here"),
        F.xxhash64("col", F.col("pos") - 1).alias("moved"),
    )
    running = F.bit_xor(F.col("here").bitwiseXOR(F.col("moved"))).over(so_far)
    without = running.bitwiseXOR(F.col("here")).bitwiseXOR(F.bit_xor("moved").over(every))
    each = each.select("place", "n", "at", without.alias("without"), F.bit_xor("here").over(every).alias("whole"))
    shortened = F.struct(F.xxhash64("without", F.col("n") - 1).alias("variant"), F.col("at").alias("gap"))
    full = F.struct(F.xxhash64("whole", "n").alias("variant"), F.lit(-1).alias("gap"))
    variants = F.when(F.col("at") == 0, F.array(shortened, full)).otherwise(F.array(shortened))
    each = each.select("place", F.inline(variants))

    # Sorted once for both: the whole line with this hash, and the earliest line with the same gap.
    same = Window.partitionBy("variant").orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole = F.min(F.when(F.col("gap") < 0, F.col("place"))).over(same)
    each = each.select("place", "variant", "gap", whole.alias("whole"))
    earliest = F.min("place").over(Window.partitionBy("variant", "gap"))
    each = each.select("place", "whole", earliest.alias("earliest"))
    each = each.filter("whole <> place OR earliest <> place")
    pairs = each.select("place", F.explode(F.array("whole", "earliest")).alias("other"))
    pairs = pairs.filter("place <> other").select(
        F.greatest("place", "other").alias("place"), F.least("place", "other").alias("other")
    )
    pairs = pairs.groupBy("place").agg(F.min("other").alias("other"))
    others = chosen.select(F.col("place").alias("other"), F.col("words").alias("other_words"))
    near = pairs.join(chosen, "place").join(others, "other")
    near = near.filter(one_word_apart(F.col("words"), F.col("other_words")))
    return near.select(F.col("place").alias("first"), "other")


def letters(words: Column) -> Column:
    """One character for each word, so that the edit distance of strings is that of the words."""
    code = lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(1 << 20)) + F.lit(1 << 16))
    codes = F.array_join(F.transform(words, lambda word: F.lpad(code(word), 8, "0")), "")
    return F.decode(F.unhex(codes), "UTF-32")


def lines_with_shared_mark(firsts: DataFrame) -> DataFrame:
    """Long distinct lines, once for each of their marks that another one has too."""
    each = firsts.filter("long IS NOT NULL").select(F.col("first").alias("place"), F.explode("long.marks").alias("mark"))
    lines = F.count("*").over(Window.partitionBy("mark"))
    shared = each.select("place", "mark", lines.alias("lines")).filter("lines > 1").drop("lines")
    return shared.join(firsts.select(F.col("first").alias("place"), "long.n", "long.sketch"), "place")


def alike(one: DataFrame, two: DataFrame) -> Column:
    """Whether two long lines with a common mark may be few enough words apart."""
    most = edits_allowed(F.least(one["n"], two["other_n"]))
    flipped = F.bit_count(one["sketch"].bitwiseXOR(two["other_sketch"]))
    return (one["mark"] == two["other_mark"]) & (F.abs(one["n"] - two["other_n"]) <= most) & (flipped <= 2 * most)


def as_other(marked: DataFrame) -> DataFrame:
    return marked.select(*(F.col(name).alias("other" if name == "place" else f"other_{name}") for name in marked.columns))


def revised_lines(chosen: DataFrame, marked: DataFrame, changed: DataFrame) -> DataFrame:
    """Places of distinct long lines with several words changed, the earlier one's, and edits.

    Lines in ``changed`` have a link already; others may still link to them.
    """
    texts = chosen.join(marked.select("place").distinct(), "place", "left_semi")
    texts = stored(texts.select("place", F.size("words").alias("n"), letters(F.col("words")).alias("letters")), "long-lines")
    others = as_other(texts)

    def links(pairs: DataFrame) -> DataFrame:
        both = pairs.select("place", "other").distinct().join(texts, "place").join(others, "other")
        most = edits_allowed(F.least("n", "other_n"))
        edits = F.call_function("levenshtein", F.col("letters"), F.col("other_letters"), most)
        near = both.select("place", "other", edits.alias("edits")).filter("edits >= 0")
        near = near.groupBy("place").agg(F.min(F.struct("other", "edits")).alias("link"))
        return near.select(F.col("place").alias("first"), "link.other", "link.edits")

    without_link = lambda linked: marked.join(linked.select(F.col("first").alias("place")), "place", "left_anti")
    earliest = marked.groupBy("mark").agg(F.min(F.struct("place", "n", "sketch", "mark")).alias("line")).select("line.*")
    rest, earliest = without_link(changed), as_other(earliest)
    found = stored(links(rest.join(earliest, alike(rest, earliest) & (F.col("other") < F.col("place")))), "revised-lines")
    rest, every = without_link(changed.select("first").unionAll(found.select("first"))), as_other(marked)
    return found.unionAll(links(rest.join(every, alike(rest, every) & (F.col("other") < F.col("place")))))


def one_word_apart(one: Column, two: Column) -> Column:
    """Whether two lists of words are at an edit distance of at most one."""
    differs = F.filter(
        F.zip_with(one, two, lambda a, b: ~a.eqNullSafe(b)), lambda differs: differs
    )
    at = F.array_position(F.zip_with(one, two, lambda a, b: ~a.eqNullSafe(b)), True).cast("int")
    size, other = F.size(one), F.size(two)
    longest = F.greatest(size, other)
    rest = lambda words, moved: F.slice(words, at + moved, longest)
    return (
        ((size == other) & (F.size(differs) <= 1))
        | ((size == other + 1) & (rest(one, 1) == rest(two, 0)))
        | ((size + 1 == other) & (rest(one, 0) == rest(two, 1)))
    )


def repeated_lines(documents: DataFrame, least_words: int = 10) -> DataFrame:
    """Lines of (doc_id, text) that repeat an earlier line.

    Returns a row for each: ``doc_id`` and ``line_no`` (from 0), the place of the
    earlier line, and how many words differ: at most one, or one in PER_EDIT. Lines of
    fewer than ``least_words`` words repeat only if equal. Blank lines and null texts are left
    out. Rows that share an id are one document; a null id is the smallest.
    """
    lines = stored(split_lines(documents, least_words), "lines")
    firsts = lines.groupBy(*LINE).agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.min("halves").alias("halves"),
        F.min("long").alias("long"),
    )
    firsts = stored(firsts, "distinct-lines")
    marked = stored(lines_with_shared_mark(firsts), "marked-lines")
    others = as_other(marked)
    similar = marked.join(others, alike(marked, others) & (F.col("other") != F.col("place")), "left_semi")
    places = lines_with_shared_half(firsts).withColumn("by_half", F.lit(True))
    places = places.unionAll(similar.select("place", F.lit(False))).groupBy("place").agg(F.max("by_half").alias("by_half"))
    chosen = stored(line_words(documents, places), "similar-lines")
    changed = stored(changed_lines(chosen.filter("by_half").drop("by_half")), "changed-lines")
    revised = revised_lines(chosen, marked, changed)
    changed = stored(changed.withColumn("edits", F.lit(1)).unionAll(revised), "linked-lines")
    earlier = firsts.drop("halves", "long").join(changed, "first", "left").filter("other IS NOT NULL OR first < last")
    found = lines.drop("halves", "long").join(earlier, LINE)
    origin = F.coalesce("other", "first")
    return found.filter((F.col("place") != F.col("first")) | F.col("other").isNotNull()).select(
        "place.doc_id",
        "place.line_no",
        origin["doc_id"].alias("first_doc_id"),
        origin["line_no"].alias("first_line_no"),
        F.coalesce("edits", F.lit(0)).alias("edits"),
    )


def without_repeated_lines(documents: DataFrame, least_words: int = 10) -> DataFrame:
    """The documents, all columns kept, without their repeated lines.

    Documents that had words and lose all of them are left out.
    """
    repeated = repeated_lines(documents, least_words).groupBy("doc_id")
    # A map finds a line's number without a search through all of them.
    numbers = F.map_from_arrays(F.collect_set("line_no"), F.transform(F.collect_set("line_no"), lambda _: F.lit(True)))
    gone = repeated.agg(numbers.alias("numbers"))
    own = documents.select(F.struct(*documents.columns).alias("own"))
    joined = own.join(gone, F.col("own.doc_id").eqNullSafe(F.col("doc_id")), "left")
    kept = F.filter(F.split("own.text", "\n"), lambda _, i: ~F.map_contains_key("numbers", i))
    text = F.when(F.col("numbers").isNull(), F.col("own.text")).otherwise(F.array_join(kept, "\n"))
    has_words = F.regexp_like(text, F.lit(r"[^\x20\x09-\x0D]"))
    cleaned = joined.filter(F.col("numbers").isNull() | has_words)
    return cleaned.select(*((text if name == "text" else F.col("own")[name]).alias(name) for name in documents.columns))
