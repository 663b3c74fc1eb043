"""Chat formatting with round-trip validation, using only DataFrame functions.

Each turn is rendered, parsed back and compared with its source. A mismatch means that its content
conflicts with the template, so stricter escaping is applied until the two are identical. Most turns
therefore need no escaping. The grammar is::

    conversation := turn*
    turn         := opener(role) content closer(role) | other[0] content other[1] content other[2]

Content never contains a marker. A marker inside a text is escaped by encoding its first character
as a numeric entity, so ``</s>`` becomes ``&#60;/s>``.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.columns import evaluate_once, with_optimiser_barrier
from coinstrata.llm.corpus import text_or_empty
from coinstrata.operators.ordering import rank_within_group

TURNS_PER_PART = 1_024

_ESCAPE = "&"


def _build_alternation_pattern(strings: Collection[str]) -> str:
    """Build a regex for any of ``strings`` that rejects most positions on the first character."""
    first_chars = "".join(dict.fromkeys(string[0] for string in strings))
    suffixes = "|".join(rf"(?<=\Q{string[0]}\E)\Q{string[1:]}\E" for string in strings)
    return rf"[\Q{first_chars}\E](?:{suffixes})"


def _to_char_entity(char: str) -> str:
    return f"{_ESCAPE}#{ord(char)};"


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that define a chat format.

    ``roles`` maps each known role to its opening and closing markers. Any other role name is
    written between the first two markers of ``other``. ``reserved`` strings are escaped in content
    but never emitted as markers.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_role: str = "assistant"

    @property
    def markers(self) -> list[str]:
        """All distinct markers, including reserved strings."""
        role_markers = [marker for pair in self.roles.values() for marker in pair]
        return list(dict.fromkeys([*role_markers, *self.other, *self.reserved]))

    def escapes(self) -> list[list[tuple[str, str]]]:
        """Return replacements per escaping level: none, markers, markers plus escape character."""
        replacements = [
            (marker, _to_char_entity(marker[0]) + marker[1:]) for marker in self.markers
        ]
        return [[], replacements, [(_ESCAPE, _to_char_entity(_ESCAPE)), *replacements]]

    def unescape(self, content: Column) -> Column:
        """Decode the escaped characters in ``content``."""
        escaped_chars = [*sorted({marker[0] for marker in self.markers}), _ESCAPE]
        return _replace_all(
            content, [(_to_char_entity(char), char) for char in escaped_chars]
        )

    def render(
        self, role: Column, text: Column, escapes: list[tuple[str, str]]
    ) -> Column:
        """Render one turn, applying the ``escapes`` replacements to its content."""
        content = _replace_all(text, escapes)
        role_cases = [
            F.when(role == name, F.concat(F.lit(opener), content, F.lit(closer)))
            for name, (opener, closer) in self.roles.items()
        ]
        opener, separator, closer = map(F.lit, self.other)
        fallback = F.concat(
            opener, _replace_all(role, escapes), separator, content, closer
        )
        return F.coalesce(*role_cases, fallback)

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn. Malformed segments become null."""
        openers = [*(opener for opener, _ in self.roles.values()), self.other[0]]
        return F.transform(
            F.split(formatted, f"(?={_build_alternation_pattern(openers)})"),
            self._parse_turn,
        )

    def _parse_turn(self, segment: Column) -> Column:
        marker_pattern = _build_alternation_pattern(self.markers)
        tokens = F.struct(
            F.regexp_extract_all(segment, F.lit(marker_pattern), 0).alias("markers"),
            F.transform(F.split(segment, marker_pattern), self.unescape).alias(
                "contents"
            ),
        )
        return evaluate_once(tokens, self._match_rules)

    def _match_rules(self, tokens: Column) -> Column:
        markers = tokens["markers"]
        contents = tokens["contents"]
        rules = [
            (pair, _turn_struct(F.lit(name), contents[1]))
            for name, pair in self.roles.items()
        ]
        rules.append((self.other, _turn_struct(contents[1], contents[2])))
        matches = [
            F.when(markers == F.lit(list(expected)), turn) for expected, turn in rules
        ]
        is_enclosed = (contents[0] == "") & (F.element_at(contents, -1) == "")
        return F.when(is_enclosed, F.coalesce(*matches))

    def render_verified(self, role: Column, text: Column) -> Column:
        """Render a turn at the lowest escaping level that parses back to the same role and text.

        Raises an error if no level round-trips, which only happens if the markers overlap.
        """

        def check_round_trip(rendered: Column) -> Column:
            return F.when(
                self.parse(rendered) == F.array(_turn_struct(role, text)), rendered
            )

        renderings = [
            self.render(role, text, replacements) for replacements in self.escapes()
        ]
        attempts = [
            evaluate_once(rendered, check_round_trip) for rendered in renderings
        ]
        return F.coalesce(
            *attempts, F.raise_error("the template cannot hold a turn reversibly")
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate the unescaped text of all ``loss_spans`` without a separator."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, splitting each conversation's ordered rows into chunks of ``turns_per_part``.

    Only conversations that exceed this size are sorted across range partitions, and one narrow
    row for each of them is broadcast.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    turn_counts = keyed.groupBy("conversation").count()
    oversized = F.broadcast(turn_counts.filter(F.col("count") > turns_per_part))
    single_part = keyed.join(oversized, "conversation", "left_anti").select(
        *turns.columns, F.lit(0)
    )
    # Salt with the source partition id so a range boundary can fall between duplicate rows.
    salted = keyed.withColumn("split", F.spark_partition_id()).join(
        oversized, "conversation", "semi"
    )
    ranked = rank_within_group(
        salted, "conversation", ["turn", "role", "text", "split"]
    )
    part = F.floor((F.col("position") - 1) / turns_per_part)
    return ranked.select(*turns.columns, part.alias("part")).union(single_part)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``part``, the ``formatted`` text, and ``loss_spans``: the zero-based
    ``start`` and ``length``, in code points, of each text of the trained role. A conversation
    produces one row (part 0) unless it has more than ``turns_per_part`` rows, regardless of their
    turn numbers. Longer conversations are split into parts of that size, which concatenate to the
    full text, so no task has to hold an unbounded conversation.

    A null text or role is treated as empty, and texts are never truncated. Rows with a null
    ``conv_id`` form one conversation. Null turns sort first, ties are broken by role and text, and
    duplicate rows are preserved. Other columns are ignored. Empty input gives an empty result.
    """
    normalised = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _assign_parts(normalised, turns_per_part)
    # Repartition before rendering to avoid shuffling both the raw and the rendered text.
    sort_cols = ["conv_id", "part", "turn", "role", "text"]
    ordered = parts.repartition("conv_id", "part").sortWithinPartitions(*sort_cols)
    verified = template.render_verified(F.col("role"), F.col("text"))
    rendered = ordered.withColumn("rendered", with_optimiser_barrier(verified))

    opener, closer = template.roles[template.trained_role]
    size = F.length("rendered")
    window = Window.partitionBy(*sort_cols[:2]).orderBy(*sort_cols[2:])
    start = F.zeroifnull(
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    span = F.struct(
        (F.col("start") + len(opener)).alias("start"),
        (size - len(opener + closer)).alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "rendered")))[
        "rendered"
    ]
    spans = F.sort_array(
        F.collect_list(F.when(F.col("role") == template.trained_role, span))
    )
    return (
        rendered.withColumn("start", start.cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns, "").alias("formatted"), spans.alias("loss_spans")
        )
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from the formatted output alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline of each
    turn), ``loss_chars`` and ``loss_sha256`` (of the masked text) and ``formatted_chars``. Hashing
    is not incremental, so unlike formatting, the audit needs each conversation to fit in one row.
    """

    def serialise_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def concat_parts(part_text: Column) -> Column:
        parts = F.sort_array(F.collect_list(F.struct("part", part_text.alias("text"))))
        return F.array_join(parts["text"], "")

    parsed = formatted.withColumn("turns", template.parse(F.col("formatted")))
    masked = concat_parts(template.masked_text(F.col("formatted"), F.col("loss_spans")))
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(
            concat_parts(F.array_join(F.transform("turns", serialise_turn), "")), 256
        ).alias("turns_sha256"),
        F.length(masked).cast("long").alias("loss_chars"),
        F.sha2(masked, 256).alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
