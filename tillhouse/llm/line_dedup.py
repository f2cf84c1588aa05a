"""Fuzzy line deduplication, using only DataFrame functions.

Each line is fingerprinted with a SimHash of its words. Fingerprints within a small Hamming distance must agree on whole
blocks, so joining on blocks finds them: see Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling"
(2007). Candidate pairs are linked if their word-level edit similarity meets the threshold, and each connected component
(*group*) keeps its first occurrence.

SimHash finds only the closest near-duplicates. The rest are found by a prefix filter, which has no false negatives: see
Xiao, Wang and Lin, "Ed-Join" (2008). An edit changes at most two of a line's n-grams (word bigrams). So if each line is
indexed by its rarest n-grams, more of them than the allowed edits can change, any two similar lines share a bucket and
contain its n-gram at nearly the same position.

A line is identified by ``place``, the document ID and line number of its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.jobs import deduplicate_by_key, stored
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import CountedFrame, materialize

# The SimHash votes for four bits are summed in the 16-bit lanes of one long, so the words per fingerprint are capped to
# avoid overflow. A line with more distinct words gets several fingerprints, each over a chunk of them.
_LANES = 0x0001000100010001
_LOWER_TOP_BITS = 0x0000800080008000
_WORDS_PER_FINGERPRINT = 30_000
# Word and n-gram frequencies are each approximated with this many hash slots. Any n-gram ordering finds all similar
# lines; a good one keeps the buckets small.
_HASH_SLOTS = 1 << 17
# The low bits of an encoded n-gram hold its position. The maximum is a wildcard for later positions and repeated n-grams.
_POSITION_BITS, _GRAM_HASH_BITS = 12, 37
_ANY_POSITION = (1 << _POSITION_BITS) - 1
# Longer lines share more n-grams by chance, so they must share up to this many to be compared.
_MAX_REQUIRED_SHARED_BUCKETS = 4
# A line's sketch is a bitmap with one bit set per word, stored in these long columns.
_SKETCH_COLUMNS = [f"sketch{i}" for i in range(4)]
# A tally is a larger sketch that also sets a bit for each repeat of a word. Only lines that may link groups get one.
_TALLY_COLUMNS = [f"tally{i}" for i in range(16)]
# Approximate number of lines of a large bucket processed in the first round, and the growth factor for later rounds.
_COMPARISON_ROUND_SIZE = 64


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching near-duplicate lines.

    Two lines match if their word-level edit distance is at most ``100 - min_percent`` percent of the longer line's word
    count. Every such pair is found. The other settings only tune the initial SimHash pass and do not change the result:
    it selects lines whose fingerprints, split into ``blocks``, agree on ``matching_blocks`` of them and differ in at
    most ``max_distance`` bits. The defaults give a 25-bit join key, which suits up to a few billion distinct lines; use
    3 of 6 or 4 of 7 blocks beyond that.
    """

    min_percent: int = 80
    blocks: int = 5
    matching_blocks: int = 2
    max_distance: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or not 1 <= self.matching_blocks <= self.blocks <= 64
        ):
            raise ValueError(
                "need 0 < min_percent <= 100 and 1 <= matching_blocks <= blocks <= 64"
            )

    def masks(self) -> list[int]:
        """Return a bit mask, as a signed long, for each combination of matching blocks."""
        block_combinations = combinations(range(self.blocks), self.matching_blocks)
        masks = [
            sum(1 << bit for bit in range(64) if bit * self.blocks // 64 in block_ids)
            for block_ids in block_combinations
        ]
        return [mask - (mask >> 63 << 64) for mask in masks]


def dedup_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove ``repeated_lines`` from each document and return ``doc_id, text, n_lines, n_removed``.

    The remaining lines are unchanged. Null text stays null and has no lines. Text with every line removed becomes empty.
    """
    return _rebuild_without_repeated_lines(
        documents.select("doc_id", "text"), matching
    ).select("doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, but keep all input columns and drop documents that become blank."""
    deduplicated = _rebuild_without_repeated_lines(documents, matching)
    row = F.col("row").withField("text", F.col("text"))
    # A filter would be pushed below the projection and rebuild each text a second time.
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    return deduplicated.select(F.inline(F.when(should_keep, F.array(row))))


@stored
def repeated_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id, removed``, listing the zero-based numbers of lines whose group occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then line number. Text is split on line feeds, and lines are tokenized into
    lowercase runs of letters and digits. A line without tokens, such as a blank one, is always kept. Lines of any length
    are compared in full, in time quadratic in their word count. Rows with a null ``doc_id`` are dropped, duplicate IDs
    keep the greatest text, other columns are ignored, and empty input gives an empty result.
    """
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    occurrences = materialize(compute_line_fingerprints(texts)).frame
    line_id = F.struct("doc_id", "line_no")
    by_content = occurrences.groupBy("digest", "fingerprint", "words")
    lines = materialize(
        by_content.agg(F.min(line_id).alias("place"), F.count("*").alias("copies"))
    ).frame

    duplicated_lines = lines.filter("copies > 1").select(
        "digest", "fingerprint", "place"
    )
    exact_duplicates = join_skewed(
        occurrences, duplicated_lines, ["digest", "fingerprint"]
    ).filter(line_id != F.col("place"))
    coded = materialize(_encode_lines(texts, lines, matching)).frame
    near_duplicates = _find_near_duplicate_lines(
        _assign_simhash_buckets(lines, matching),
        _assign_ngram_buckets(coded, matching),
        coded,
        matching,
    )
    removed = exact_duplicates.select("doc_id", "line_no").union(
        near_duplicates.select("place.*")
    )
    return removed.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )


def compute_line_fingerprints(texts: DataFrame) -> DataFrame:
    """Compute the SimHash of each line that has words. Returns ``doc_id, line_no, digest, words, fingerprint``."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.select(
        "doc_id", "line_no", _tokenize_line(F.col("line")).alias("all")
    )
    keys = ["doc_id", "line_no", "digest", "words"]
    with_digest = tokenized.withColumns(
        {"digest": F.xxhash64("all"), "words": F.size("all")}
    )
    words = with_digest.select(
        *keys, F.posexplode(F.array_distinct("all")).alias("number", "word")
    )
    hashed = words.selectExpr(
        *keys, f"number div {_WORDS_PER_FINGERPRINT} AS share", "xxhash64(word) AS hash"
    )
    votes = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(_LANES)).alias(f"votes{bit}")
        for bit in range(16)
    ]
    vote_counts = hashed.groupBy(*keys, "share").agg(
        F.count("*").alias("voters"), *votes
    )
    # Subtracting a lane's votes from 0x8000 plus half the word count clears its top bit exactly when they are a
    # majority. The top bit of the highest lane is the sign bit, which a majority sets instead.
    thresholds = f"shiftright(voters, 1) * {_LANES} + {_LOWER_TOP_BITS}"
    majorities = (
        f"shiftright(({thresholds} - votes{bit}) ^ {_LOWER_TOP_BITS}, 15) & {_LANES}"
        for bit in range(16)
    )
    fingerprint = " | ".join(
        f"shiftleft({majority}, {bit})" for bit, majority in enumerate(majorities)
    )
    return vote_counts.selectExpr(*keys, f"{fingerprint} AS fingerprint")


def _tokenize_line(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{M}\p{N}]+"), "")


def _encode_lines(
    texts: DataFrame, lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return ``place, codes`` (one hash per word) for the distinct lines long enough to have a near-duplicate."""
    eligible = lines.filter(f"(words + 1) * {100 - matching.min_percent}L >= 100")
    line_numbers = eligible.groupBy("place.doc_id").agg(
        F.collect_set("place.line_no").alias("numbers")
    )
    with_lines = texts.join(line_numbers.hint("shuffle_hash"), "doc_id").withColumn(
        "lines", F.split("text", "\n")
    )
    selected = with_lines.select(
        "doc_id", "lines", F.explode("numbers").alias("line_no")
    )
    word_hashes = F.transform(
        _tokenize_line(F.col("lines")[F.col("line_no")]), lambda word: F.hash(word)
    )
    return selected.select(
        F.struct("doc_id", "line_no").alias("place"), word_hashes.alias("codes")
    )


def _assign_ngram_buckets(coded: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Build the prefix filter index, with columns ``bucket, place, words, position, needed``.

    Similar lines share at least as many buckets as the minimum ``needed`` in those buckets. The edits that produce a
    similar line, longer or shorter, affect at most ``max_changed_ngrams`` of a line's n-grams, counting repeats. The
    first k unaffected n-grams are therefore among the first ``max_changed_ngrams + k`` of each line. So a line that
    repeats one sentence many times is indexed only by the rarer n-grams of that sentence.
    """
    # If a third of the words may change, similar lines need not share any bigram, so fall back to unigrams.
    ngram_size = 2 if 3 * matching.min_percent > 200 else 1
    max_changed_ngrams = F.expr(
        f"int(words * {ngram_size * (100 - matching.min_percent)}L div 100)"
    )
    required_buckets = _required_shared_buckets()

    def get_bucket(ngram: Column | str) -> Column:
        return F.shiftright(ngram, _POSITION_BITS)

    def get_position(ngram: str) -> Column:
        return F.col(ngram).bitwiseAND(_ANY_POSITION).cast("int")

    def has_duplicate_at(offset: int) -> Column:
        return get_bucket(F.get("grams", F.col("number") + offset)).eqNullSafe(
            get_bucket("gram")
        )

    ranked = _rank_ngrams_by_rarity(coded, ngram_size)
    prefix = ranked.select(
        "*",
        F.posexplode(F.slice("grams", 1, max_changed_ngrams + required_buckets)).alias(
            "number", "gram"
        ),
    )
    encoded_ngram = F.when(
        has_duplicate_at(1), F.col("gram").bitwiseOR(_ANY_POSITION)
    ).otherwise(F.col("gram"))
    prefix_index = prefix.filter(~has_duplicate_at(-1)).select(
        encoded_ngram.alias("gram"), "place.*", "words"
    )
    join_condition = (
        _same_bucket(get_bucket("own.gram"), get_bucket("other.gram"))
        & _passes_length_filter(
            get_position("own.gram"), get_position("other.gram"), matching
        )
        & ~F.expr("own.doc_id <=> other.doc_id AND own.line_no <=> other.line_no")
    )
    # Both sides use every column, so Spark reuses one shuffle exchange.
    candidates = prefix_index.alias("own").join(
        prefix_index.hint("merge").alias("other"), join_condition, "left_semi"
    )
    return candidates.select(
        get_bucket("gram").alias("bucket"),
        F.struct("doc_id", "line_no").alias("place"),
        "words",
        get_position("gram").alias("position"),
        # A single repeated n-gram may be all that two lines share.
        F.when(get_position("gram") == _ANY_POSITION, 1)
        .otherwise(required_buckets)
        .alias("needed"),
    )


def _required_shared_buckets() -> Column:
    return F.expr(f"int(least(1 + words div 64, {_MAX_REQUIRED_SHARED_BUCKETS}))")


def _rank_ngrams_by_rarity(coded: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``place, words, grams``, rarest n-gram first. Each packs its frequency rank, hash and position in a long."""
    num_ngrams = F.size("codes") - (ngram_size - 1)

    def encode_ngrams(frequency_levels: Column) -> Column:
        def encode_ngram(first: Column, last: Column) -> Column:
            rank = (
                frequency_levels[_word_slot(first)]
                + frequency_levels[_word_slot(last)]
                + frequency_levels[_ngram_slot(first, last)]
            )
            return F.shiftleft(rank.cast("long"), _GRAM_HASH_BITS) + _ngram_hash(
                first, last
            )

        return F.zip_with(
            F.slice("codes", 1, num_ngrams),
            F.slice("codes", ngram_size, num_ngrams),
            encode_ngram,
        )

    def append_position(ngram: Column, position: Column) -> Column:
        # Spark sorts numeric arrays much faster when their elements are non-nullable.
        return F.coalesce(
            F.shiftleft(ngram, _POSITION_BITS)
            + F.least(position, F.lit(_ANY_POSITION)),
            F.lit(0),
        )

    # A literal lookup table would be inlined in every plan that Spark retains. Its column is referenced only once and
    # `coded` is read directly from files, so Spark accesses the table in place instead of copying it to each row.
    with_lookup = coded.withColumn(
        "table",
        F.array(
            materialize(_compute_frequency_levels(coded, ngram_size)).frame.scalar()
        ),
    )
    ngrams = F.sort_array(
        F.transform(F.transform("table", encode_ngrams)[0], append_position)
    )
    return with_lookup.select(
        "place", F.size("codes").alias("words"), ngrams.alias("grams")
    )


def _compute_frequency_levels(coded: DataFrame, ngram_size: int) -> DataFrame:
    """Return a single row with an array of log-scaled frequency levels, one per hash slot.

    An n-gram's level is 0 unless its slot's count is well above the mean, in which case it outweighs its words' levels.
    """
    words = coded.select("codes", F.posexplode("codes").alias("start", "first"))
    first = F.col("first")
    last = F.get("codes", F.col("start") + (ngram_size - 1))
    # Each slot type is aggregated in the codegen stage that produces it, which avoids building a row per word.
    word_counts = (
        coded.select(F.explode("codes").alias("code"))
        .groupBy(_word_slot(F.col("code")).alias("slot"))
        .count()
    )
    ngram_counts = words.groupBy(_ngram_slot(first, last).alias("slot")).count()
    all_slots = coded.sparkSession.range(2 * _HASH_SLOTS, numPartitions=1).selectExpr(
        "int(id) AS slot", "1L AS count"
    )
    slots = union_by_name([word_counts, ngram_counts, all_slots]).filter(
        "slot IS NOT NULL"
    )
    counts = slots.groupBy("slot").agg(F.sum("count").alias("count"))
    counts_by_slot = F.sort_array(F.collect_list(F.struct("slot", "count")))["count"]
    frequency_table = counts.agg(
        counts_by_slot.alias("counts"), F.avg("count").alias("mean")
    )

    def compute_level(count: Column, slot: Column) -> Column:
        ngram_level = 512 * F.floor(F.log2(F.greatest(count / F.col("mean"), F.lit(1))))
        return (
            F.when(slot < _HASH_SLOTS, 4 * F.log2(count))
            .otherwise(ngram_level)
            .cast("smallint")
        )

    return frequency_table.select(
        F.transform("counts", compute_level).alias("commonness")
    )


def _word_slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(_HASH_SLOTS - 1)


def _ngram_slot(first: Column, last: Column) -> Column:
    return _word_slot(F.shiftright(first, 15).bitwiseXOR(last)).bitwiseOR(_HASH_SLOTS)


def _ngram_hash(first: Column, last: Column) -> Column:
    """Return a signed hash of ``_GRAM_HASH_BITS`` bits. The inputs are already hashes and need no further mixing."""
    return first.cast("long") * 31 + last


def _assign_simhash_buckets(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return ``bucket, place, words, position, needed`` for each bucket a line shares with one of a similar fingerprint.

    The large self-join carries only fingerprints and, as a semi join, stops at the first match for each.
    """
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in matching.masks()
    ]
    fingerprints = lines.groupBy("fingerprint").count()
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    join_condition = (
        F.col("own.bucket") == F.col("other.bucket")
    ) & _hamming_distance().between(1, matching.max_distance)
    near_matches = bucketed.alias("own").join(
        bucketed.alias("other"), join_condition, "left_semi"
    )
    exact_matches = fingerprints.filter("count > 1").select("fingerprint", buckets[0])
    candidates = join_skewed(
        lines.select("place", "fingerprint", "words"),
        near_matches.union(exact_matches).distinct(),
        ["fingerprint"],
    )
    return candidates.select(
        "bucket",
        "place",
        "words",
        F.lit(_ANY_POSITION).alias("position"),
        F.lit(1).alias("needed"),
    )


def _with_sketches(members: DataFrame, coded: DataFrame) -> DataFrame:
    """Add each line's ``_SKETCH_COLUMNS``. The join keys are plain numbers, which Spark sorts much faster than structs."""
    words = coded.selectExpr("place.*", "explode(codes) AS code")
    sketches = words.groupBy("doc_id", "line_no").agg(*_bitmap(_SKETCH_COLUMNS))
    joined = (
        members.select("place.*", "*")
        .drop("place")
        .join(sketches, ["doc_id", "line_no"])
    )
    return joined.withColumn("place", F.struct("doc_id", "line_no")).select(
        *members.columns, *_SKETCH_COLUMNS
    )


def _filter_to_bucket_members(coded: DataFrame, members: DataFrame) -> DataFrame:
    """Filter ``coded`` to the lines in ``members`` and materialize the result, so later steps read only those lines."""
    return materialize(
        coded.join(members.select("place").distinct(), "place", "left_semi")
    ).frame


def _tallies(coded: DataFrame) -> DataFrame:
    """Return each line's ``place``, its ``tally`` bitmap, and ``hidden``, the number of words lost to bit collisions."""
    words = coded.repartition("place").select("place", F.explode("codes").alias("word"))
    occurrences = (
        words.groupBy("place", "word")
        .count()
        .selectExpr("*", "explode(sequence(1, count)) AS repeat")
    )
    hashed = occurrences.select("place", F.hash("word", "repeat").alias("code"))
    tallies = hashed.groupBy("place").agg(
        F.count("*").alias("words"), *_bitmap(_TALLY_COLUMNS)
    )
    num_set_bits = " + ".join(f"bit_count({name})" for name in _TALLY_COLUMNS)
    return tallies.selectExpr(
        "place",
        f"words - ({num_set_bits}) AS hidden",
        f"array({', '.join(_TALLY_COLUMNS)}) AS tally",
    )


def _bitmap(names: list[str]) -> list[Column]:
    """Build aggregate expressions that set one bit per ``code`` in a bitmap spanning the named long columns."""
    format_bit_or = f"bit_or(if(pmod(shiftright(code, 6), {len(names)}) = {{}}, shiftleft(1L, code & 63), 0L))".format
    return [F.expr(format_bit_or(i)).alias(name) for i, name in enumerate(names)]


def _spellings(coded: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``place, spelling`` for the paired lines, encoding each word as one of 32,768 characters for ``levenshtein``."""
    line_ids = pairs.select(
        F.explode(F.array("a.place", "b.place")).alias("place")
    ).distinct()
    characters = F.transform(
        "codes", lambda word_hash: F.hex(word_hash.bitwiseAND(0x7FFF) + 0x4000)
    )
    encoded_string = F.decode(F.unhex(F.array_join(characters, "")), "UTF-16BE")
    return coded.join(line_ids.hint("shuffle_hash"), "place", "left_semi").select(
        "place", encoded_string.alias("spelling")
    )


def _find_near_duplicate_lines(
    simhash_buckets: DataFrame,
    ngram_buckets: DataFrame,
    coded: DataFrame,
    matching: LineMatchConfig,
) -> DataFrame:
    """Return the ``place`` of every line that is connected to an earlier one.

    Each line is first compared with the earliest line of similar length in each of its SimHash and n-gram buckets,
    which connects most of a large group of near-duplicates in linear time. ``_iter_group_merges`` finds the remaining
    links.
    """
    members = materialize(ngram_buckets).frame.withColumn("by_gram", F.lit(True))
    members = members.unionByName(
        materialize(simhash_buckets).frame.withColumn("by_gram", F.lit(False))
    )
    members = materialize(_with_sketches(members, coded)).frame
    join_condition = _is_candidate_pair(matching) & (
        F.col("own.place") != F.col("other.place")
    )
    members = materialize(
        members.alias("own").join(members.alias("other"), join_condition, "left_semi")
    ).frame
    coded = _filter_to_bucket_members(coded, members)

    line = F.struct("place", "words", "position", "needed", *_SKETCH_COLUMNS)
    length_bin = F.floor(F.log("words") * 100 / max(100 - matching.min_percent, 1))
    earliest = (
        members.groupBy("bucket", length_bin)
        .agg(F.min(line).alias("line"))
        .select("bucket", "line.*")
    )
    all_members = members.withColumn("inside", F.lit(True))
    links = _links(
        all_members, earliest, _is_candidate_pair(matching), "place", coded, matching
    )
    groups = materialize(connected_components(links.frame).toDF("place", "group")).frame

    grouped = (
        members.filter("by_gram")
        .join(groups, "place", "left")
        .withColumn("group", F.coalesce("group", "place"))
    )
    return (
        union_by_name([groups, *_iter_group_merges(grouped, coded, matching)])
        .filter("place != group")
        .select("place")
    )


def _iter_group_merges(
    members: DataFrame, coded: DataFrame, matching: LineMatchConfig
) -> Iterator[DataFrame]:
    """Yield the merges from each comparison round, mapping each merged group's first ``place`` to its new ``group``.

    The lines due in a round are paired with all lines of other groups in their buckets, then excluded from later
    rounds. Rounds grow until no lines remain, so no link is missed. A line that is similar to a sizable fraction of a
    large group merges into it in an early round, and is never compared with the rest of that group.
    """
    multi_group_members, num_pending = materialize(
        _filter_multi_group_buckets(materialize(members).frame)
    )
    if not num_pending:
        return
    coded = _filter_to_bucket_members(coded, multi_group_members)
    tallies = materialize(_tallies(coded)).frame
    round_size = _COMPARISON_ROUND_SIZE
    join_condition = (
        (F.col("own.trail") != F.col("other.trail"))
        & _is_candidate_pair(matching)
        & _passes_overlap_filter(matching)
    )
    # Split each bucket in two, so the join never iterates over pairs in which neither line is due.
    due_bucket = 2 * F.col("bucket")
    deferred_bucket = 2 * F.col("bucket") + 1
    while True:
        hash_rank = F.pmod(
            F.xxhash64("place"), F.max("lines").over(Window.partitionBy("place"))
        )
        pending = materialize(
            multi_group_members.join(tallies, "place").withColumns(
                {"trail": _hash_preceding_buckets(), "due": hash_rank < round_size}
            )
        ).frame
        own = pending.withColumn(
            "bucket", F.when(F.col("due"), due_bucket).otherwise(deferred_bucket)
        )
        outside_largest = pending.filter("NOT inside")
        other = outside_largest.withColumn("bucket", due_bucket).union(
            outside_largest.filter("due").withColumn("bucket", deferred_bucket)
        )
        links = _links(own, other, join_condition, "group", coded, matching)
        members = remaining = pending.filter("NOT due").select(*members.columns)
        if links.rows:
            merged = connected_components(links.frame)
            yield merged.toDF("place", "group")
            regrouped = join_skewed(
                remaining, merged.toDF("group", "merged"), ["group"], "left"
            )
            members = regrouped.withColumn("group", F.coalesce("merged", "group")).drop(
                "merged"
            )
        if remaining.isEmpty():
            return
        multi_group_members = _filter_multi_group_buckets(materialize(members).frame)
        round_size = round_size * _COMPARISON_ROUND_SIZE


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with several groups, adding ``lines`` (bucket size) and ``inside`` (in its largest group)."""
    group_sizes = members.groupBy("bucket", "group").count()
    largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
    buckets = group_sizes.groupBy("bucket").agg(
        largest_group, F.sum("count").alias("lines"), F.count("*").alias("groups")
    )
    multi_group_members = join_skewed(
        members, buckets.filter("groups > 1").drop("groups"), ["bucket"]
    )
    return multi_group_members.withColumn(
        "inside", F.col("group") == F.col("largest")
    ).drop("largest")


def _hash_preceding_buckets() -> Column:
    """Hash a line's preceding ``needed`` buckets, along with their n-grams' offsets from the current n-gram.

    Two lines with the same hash (``trail``) already share enough earlier buckets and can skip this one. So a long shared
    passage produces candidate pairs only at its rarest n-grams. A line's first buckets get a hash unique to that line.
    """
    line_window = Window.partitionBy("place").orderBy("bucket")
    hash_inputs = [F.col("position") == _ANY_POSITION]
    for lag in range(1, _MAX_REQUIRED_SHARED_BUCKETS + 1):
        bucket = F.coalesce(F.lag("bucket", lag).over(line_window), F.xxhash64("place"))
        offset = F.lag("position", lag).over(line_window) - F.col("position")
        hash_inputs.append(
            F.when(_required_shared_buckets() >= lag, F.xxhash64(bucket, offset))
        )
    return F.xxhash64(*hash_inputs)


def _links(
    own: DataFrame,
    other: DataFrame,
    meet: Column,
    node: str,
    coded: DataFrame,
    matching: LineMatchConfig,
) -> CountedFrame:
    """Return pairs of different ``node`` values linked by similar lines that satisfy the join condition ``meet``.

    Each candidate pair is verified once. Lines of ``own`` that are not ``inside`` must also be in ``other``, and are
    paired only with earlier lines there.
    """
    should_compare = F.expr(
        f"own.{node} != other.{node} AND (own.inside OR own.place > other.place)"
    )
    endpoints = [
        F.struct(F.col(f"{side}.place"), F.col(f"{side}.{node}").alias("node"))
        for side in ("own", "other")
    ]
    joined = own.alias("own").join(other.alias("other"), meet & should_compare)
    required_buckets = F.least("own.needed", "other.needed").alias("needed")
    joined = joined.select(
        F.least(*endpoints).alias("a"),
        F.greatest(*endpoints).alias("b"),
        _max_edit_distance(matching),
        required_buckets,
    )
    distinct_pairs = joined.groupBy("a", "b", "allowed").agg(
        (F.count("*") >= F.min("needed")).alias("enough")
    )
    pairs, num_candidates = materialize(distinct_pairs.filter("enough"))
    node_exprs = "a.node AS one", "b.node AS another"
    if not num_candidates:
        return CountedFrame(pairs.selectExpr(*node_exprs), 0)
    encoded_strings = materialize(_spellings(coded, pairs)).frame
    for endpoint in ("a", "b"):
        endpoint_strings = encoded_strings.toDF(
            f"{endpoint}_place", f"{endpoint}_spelling"
        )
        pairs = pairs.join(
            endpoint_strings, F.col(f"{endpoint}.place") == F.col(f"{endpoint}_place")
        )
    # Most near-duplicates differ in only a few words, which a small Levenshtein threshold confirms much faster.
    within_distance = "levenshtein(a_spelling, b_spelling, {}) >= 0".format
    similar_pairs = pairs.filter(
        f"{within_distance('least(allowed, 8)')} OR allowed > 8 AND {within_distance('allowed')}"
    )
    return CountedFrame(similar_pairs.selectExpr(*node_exprs), num_candidates)


def _same_bucket(own: Column, other: Column) -> Column:
    """Test equality without Spark inferring a filter. Unlike null-safe equality, it has one join key, allowing radix sort."""
    return F.coalesce(own, F.lit(0)) == F.coalesce(other, F.lit(0))


def _max_edit_distance(matching: LineMatchConfig) -> Column:
    return F.expr(
        f"int(greatest(own.words, other.words) * {100 - matching.min_percent}L div 100)"
    ).alias("allowed")


def _passes_length_filter(
    own_position: Column, other_position: Column, matching: LineMatchConfig
) -> Column:
    """Check that the word count differences before and after a shared n-gram total at most the maximum edit distance."""
    prefix_diff = F.when(
        F.greatest(own_position, other_position) < _ANY_POSITION,
        own_position - other_position,
    ).otherwise(0)
    suffix_diff = F.col("own.words") - F.col("other.words") - prefix_diff
    return F.abs(prefix_diff) + F.abs(suffix_diff) <= _max_edit_distance(matching)


def _is_candidate_pair(matching: LineMatchConfig) -> Column:
    """Check that two lines share a bucket and that neither their lengths nor their sketches rule out a match.

    Each bit set in only one line requires a deletion or substitution, and any shortfall in its length requires insertions.
    """
    is_candidate = _same_bucket(F.col("own.bucket"), F.col("other.bucket"))
    is_candidate &= _passes_length_filter(
        F.col("own.position"), F.col("other.position"), matching
    )
    for left, right in (("own", "other"), ("other", "own")):
        unmatched_bits = " + ".join(
            f"bit_count({left}.{name} & ~{right}.{name})" for name in _SKETCH_COLUMNS
        )
        is_candidate &= F.expr(
            f"{unmatched_bits} + greatest({right}.words - {left}.words, 0)"
        ) <= _max_edit_distance(matching)
    return is_candidate


def _passes_overlap_filter(matching: LineMatchConfig) -> Column:
    """Check that two lines may share enough words, bounded by their common tally bits plus the smaller collision count."""
    shared_bit_counts = F.zip_with(
        "own.tally",
        "other.tally",
        lambda own, other: F.bit_count(own.bitwiseAND(other)),
    )
    max_overlap = F.aggregate(
        shared_bit_counts, F.lit(0), lambda acc, count: acc + count
    ) + F.least("own.hidden", "other.hidden")
    return F.greatest("own.words", "other.words") - max_overlap <= _max_edit_distance(
        matching
    )


def _hamming_distance() -> Column:
    return F.bit_count(F.col("own.fingerprint").bitwiseXOR(F.col("other.fingerprint")))


def _rebuild_without_repeated_lines(
    documents: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    documents = deduplicate_by_key(documents, "doc_id", "text")
    removals = repeated_lines(documents, matching).hint("shuffle_hash")
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    with_lines = joined.withColumn("lines", F.split("row.text", "\n"))
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    rebuilt_text = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: F.col("lines")[line_no]),
        "\n",
    )
    return with_lines.select(
        "doc_id",
        "row",
        F.when(F.col("removed").isNull(), F.col("row.text"))
        .otherwise(rebuilt_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )
