"""Reconstruct conversation threads from quoted replies, in pure Spark SQL.

Email and forum replies quote earlier messages with a ``>`` prefix. Quotes are noise in training text,
but they reveal the reply structure. Quoted blocks are normalised, hashed and joined to their source
message. Only blocks without a full match are split into lines and sentences, which are joined the
same way. The resulting reply tree is traversed depth first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from outcomelens.functions.sql import aggregate, string, with_columns
from outcomelens.llm.frames import let, hash_bucket_bits, with_exclusive_prefix_sum
from outcomelens.operators.joins import (
    fits_broadcast,
    join_salted,
    join_broadcast_or_salted,
)
from outcomelens.sources.scratch import materialize

_QUOTE_PREFIX_CHARS = string(" \t>")
_ATTRIBUTION = string(r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$")
_SENTENCE_END = string(r"(?<=[.!?])\s+|(?<=[。！？])")
_PUNCTUATION = string(r"[^a-z\p{L}\p{N}]+")
_TURNS_PER_BUCKET = 4096
_JUMP_BASE = 16
# Identifies a message and doubles as its sort key within a conversation.
_NODE_KEY = "struct(conv_id, turn IS NULL AS unnumbered, turn, xxhash64(role, role IS NULL, text, text IS NULL) AS tie)"


def split_quote_blocks(text: str) -> str:
    """Build SQL that splits a text into (level, lines) blocks of consecutive lines at the same quote level.

    Attribution lines such as "Kim wrote:" are dropped when directly followed by a deeper quote level.
    """
    end = "coalesce(get(firsts, n + 1), size(kept))"
    block = f"struct(kept[first].level AS level, transform(sequence(first, {end} - 1), i -> kept[i].line) AS lines)"
    parsed_line = let(
        "struct(length(margin) - length(replace(margin, '>')) AS level, IF(margin LIKE '%>%', rest, line) AS line)",
        rest=f"trim(LEADING {_QUOTE_PREFIX_CHARS} FROM line)",
        margin="left(line, octet_length(line) - octet_length(rest))",
    )
    is_attribution = f"coalesce(get(marked, i + 1).level, 0) > this.level AND this.line RLIKE {_ATTRIBUTION}"
    return let(
        f"transform(firsts, (first, n) -> {block})",
        marked=f"transform(split(replace(coalesce({text}, ''), '\\r\\n', '\\n'), '\\n'), line -> {parsed_line})",
        kept=f"filter(marked, (this, i) -> NOT ({is_attribution}))",
        firsts="filter(sequence(0, size(kept) - 1), i -> NOT kept[i].level <=> get(kept, i - 1).level)",
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Thread messages (conv_id, turn, role, text), where ``turn`` is the sequence number within a conversation.

    Returns one row per distinct message: conv_id, zero-based ``position`` in reply order, turn, role,
    ``text`` with quotes removed, ``reply_to`` (the parent's turn), ``depth``, and ``quotes``, which
    holds the level and source_turn of each quoted block.

    Passages are compared by their lowercased letters and digits. A block's source is the first earlier
    message in the conversation with an identical unquoted block. The fallback is the message where most
    of the block first appeared (the latest on ties), or else null. A message's parent is the source of
    its shallowest linked block (the longest on ties), and it is ordered directly after that parent and
    the parent's earlier replies. Messages without a parent are ordered by turn.

    Ties on turn are broken by a hash, and null turns sort last. Null conv_ids form one conversation,
    null text is treated as empty, other columns are ignored, and empty input gives empty output.
    No step holds a whole conversation in memory, so conversations can be of any length.
    """
    typed = messages.selectExpr(
        "conv_id", "bigint(turn)", "string(role)", "string(text)"
    )
    # Cast the node key to its materialized type; mismatched join key types would shuffle the texts again.
    stored_type = typed.selectExpr(_NODE_KEY).dtypes[0][1]
    keyed = typed.selectExpr(
        f"CAST({_NODE_KEY} AS {stored_type}) AS node", "role", "text"
    )
    tree = materialize(
        keyed.select("node")
        .distinct()
        .join(_resolve_quote_links(keyed), "node", "left")
    )
    reply_order = _compute_reply_order(tree.select("node", "parent")).join(tree, "node")

    parsed = keyed.selectExpr(
        "node", "role", f"explode(array({split_quote_blocks('text')})) AS blocks"
    )
    body_sql = "btrim(array_join(flatten(filter(blocks, block -> block.level = 0).lines), '\\n'), '\\n')"
    bodies = parsed.selectExpr(
        "node", "role", f"{body_sql} AS text", "blocks.level AS levels"
    ).dropDuplicates(["node"])
    quotes_sql = "transform(levels, (level, n) -> struct(level AS level, try_element_at(sources, n) AS source_turn))"
    # Force a sort-merge join: texts far exceed Spark's string size estimate and must not be broadcast.
    return (
        bodies.hint("merge")
        .join(reply_order, "node")
        .selectExpr(
            "node.conv_id",
            "position",
            "node.turn",
            "role",
            "text",
            "parent.turn AS reply_to",
            "depth",
            f"filter({quotes_sql}, quote -> quote.level > 0) AS quotes",
        )
    )


def build_transcripts(threaded: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Render threaded messages as training examples: conv_id, part, n_messages, ``turns`` and ``text``.

    ``text`` prefixes each message with a ``<|role|>`` line ('unknown' for a null role), and ``turns``
    holds the reply metadata. Long conversations are split into multiple parts, never truncated.
    """
    parts = with_columns(threaded, part=f"position div {messages_per_part}")
    message_sql = "struct(position, turn, role, reply_to, depth, quotes, text)"
    grouped = aggregate(
        parts, ["conv_id", "part"], messages=f"sort_array(collect_list({message_sql}))"
    )
    turn_fields = ", ".join(
        f"m.{name} AS {name}"
        for name in ("turn", "role", "reply_to", "depth", "quotes")
    )
    rendered = "concat('<|', coalesce(m.role, 'unknown'), '|>\\n', m.text)"
    return grouped.selectExpr(
        "conv_id",
        "part",
        "size(messages) AS n_messages",
        f"transform(messages, m -> struct({turn_fields})) AS turns",
        f"array_join(transform(messages, m -> {rendered}), '\\n') AS text",
    )


def _resolve_quote_links(messages: DataFrame) -> DataFrame:
    """Return the ``parent`` and a map of block number to source turn for each message with a matched quote."""
    hash_sql = _hash_passages("array(array_join(block.lines, ''))")
    blocks = materialize(
        _explode_quote_blocks(messages)
        .selectExpr("node", "block_no", "block.level", f"inline({hash_sql})")
        .distinct()
    )
    quotes = materialize(
        _join_passage_sources(blocks.filter("level > 0"), blocks.filter("level = 0"))
    )
    matched = quotes.filter("source IS NOT NULL")
    unmatched = quotes.filter("source IS NULL").drop("source")
    if not unmatched.isEmpty():
        matched = matched.unionByName(
            unmatched.join(
                _find_excerpt_sources(messages, unmatched), ["node", "block_no"]
            )
        )
    return aggregate(
        matched,
        ["node"],
        parent="max_by(source, struct(-level, n_chars, source))",
        sources="map_from_entries(collect_list(struct(block_no, source.turn)))",
    )


def _find_excerpt_sources(messages: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Find the ``source`` with the most line and sentence overlap, if any, for each quoted block (node, block_no)."""
    # Sentences still match after rewrapping, and lines still match when quoted without the surrounding lines.
    hashes_sql = _hash_passages(
        f"concat(block.lines, split(array_join(block.lines, ' '), {_SENTENCE_END}))"
    )
    unresolved = materialize(
        aggregate(excerpts, ["node"], wanted="collect_list(block_no)")
    )
    replies = join_broadcast_or_salted(
        messages, unresolved, "node", spread_by=["node"]
    ).filter("wanted IS NOT NULL")
    hashed = (
        _explode_quote_blocks(replies)
        .filter("array_contains(wanted, block_no)")
        .selectExpr("node", "block_no", f"{hashes_sql} AS p")
    )
    quoted = materialize(hashed.distinct().selectExpr("node", "block_no", "inline(p)"))

    conversations = unresolved.selectExpr("node.conv_id").distinct()
    if fits_broadcast(conversations):
        messages = messages.join(
            broadcast(conversations), expr("node.conv_id <=> conv_id"), "left_semi"
        )
    unquoted = (
        _explode_quote_blocks(messages)
        .filter("block.level = 0")
        .selectExpr("node", f"inline({hashes_sql})")
    )
    matches = _join_passage_sources(quoted, unquoted).filter("source IS NOT NULL")
    overlaps = aggregate(
        matches, ["node", "block_no", "source"], n_chars="sum(n_chars)"
    )
    return aggregate(
        overlaps, ["node", "block_no"], source="max(struct(n_chars, source)).source"
    )


def _explode_quote_blocks(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "*", f"posexplode({split_quote_blocks('text')}) AS (block_no, block)"
    )


def _hash_passages(passages: str) -> str:
    """Build SQL for the hash and length of each distinct normalised passage. Hashes are scoped to a conversation."""
    normalised = f"transform({passages}, piece -> lower(regexp_replace(replace(piece, ' '), {_PUNCTUATION}, '')))"
    hashed = (
        "struct(xxhash64(node.conv_id, letters) AS passage, length(letters) AS n_chars)"
    )
    return f"transform(array_distinct(array_remove({normalised}, '')), letters -> {hashed})"


def _join_passage_sources(quoted: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Replace each quoted ``passage`` with its earliest ``source`` message, or null if none precedes the quote."""
    originals = aggregate(unquoted, ["passage"], source="min(node)")
    joined = join_salted(quoted, originals, "passage", spread_by=["node"]).drop(
        "passage"
    )
    return with_columns(
        joined,
        source="IF(source < node AND source.conv_id <=> node.conv_id, source, NULL)",
    )


def _compute_reply_order(tree: DataFrame) -> DataFrame:
    """Compute each node's depth and pre-order position from the sizes of subtrees preceding it and its ancestors."""
    jumps = _build_jump_tables(tree)
    subtree_sizes = _propagate_sums(
        tree.selectExpr("node", "1L AS size"), jumps, "node", "ancestor"
    ).join(tree, "node")
    hash_bucket = f"shiftright(node.tie, {64 - hash_bucket_bits(tree.sparkSession)})"
    bucket = f"array(int(node.unnumbered), coalesce(node.turn div {_TURNS_PER_BUCKET}, {hash_bucket}))"
    group_key = "struct(node.conv_id, parent)"
    ranked = with_exclusive_prefix_sum(
        subtree_sizes, "skipped", "size", group=group_key, piece=bucket, order=["node"]
    )
    is_reply = "bigint(parent IS NOT NULL)"
    offsets = materialize(
        ranked.selectExpr(
            "node", f"skipped + {is_reply} AS position", f"{is_reply} AS depth"
        )
    )
    return _propagate_sums(offsets, jumps, "ancestor", "node")


def _build_jump_tables(tree: DataFrame) -> list[DataFrame]:
    """Build (node, ancestor) jump tables for ancestors 1 to 15 strides up, with strides of 1, 16, 256, ... levels.

    Any distance decomposes into at most one jump per table. Each join doubles the distance covered (pointer doubling).
    """
    jumps, span = [], _JUMP_BASE
    frontier = tree.filter("parent IS NOT NULL").toDF("node", "ancestor")
    while not frontier.isEmpty():
        if span == _JUMP_BASE:
            jumps, span = [*jumps, with_columns(frontier, strides="1")], 1
        joined = join_salted(
            frontier,
            jumps[-1].toDF("ancestor", "further", "strides"),
            "ancestor",
            spread_by=["node"],
        )
        new_jumps = joined.selectExpr(
            "node", "further AS ancestor", f"strides + {span} AS strides"
        )
        new_jumps = materialize(new_jumps.filter("strides IS NOT NULL"))
        jumps[-1], span = jumps[-1].union(new_jumps), 2 * span
        frontier = new_jumps.filter(f"strides = {span}").drop("strides")
    return [
        jump_table.filter(f"strides < {_JUMP_BASE}").drop("strides")
        for jump_table in jumps
    ]


def _propagate_sums(
    values: DataFrame, jumps: Sequence[DataFrame], src_col: str, dst_col: str
) -> DataFrame:
    """Add the values of all descendants or all ancestors to each node, in one pass per jump table."""
    cols = [col for col in values.columns if col != "node"]
    for jump_table in jumps:
        edges = jump_table.selectExpr(f"{src_col} AS node", f"{dst_col} AS taker")
        incoming = join_salted(edges, values, "node", spread_by=["taker"]).selectExpr(
            "taker AS node", *cols
        )
        values = materialize(
            aggregate(
                values.unionByName(incoming),
                ["node"],
                **{col: f"sum({col})" for col in cols},
            )
        )
    return values
