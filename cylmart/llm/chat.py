"""Format conversations with a declarative chat template, setting a loss flag on each text segment.

Input has one row per turn: conv_id, turn, role, text. Turns are ordered by `turn` (nulls last), then role, then text.
Duplicate rows are kept as separate turns. A null role or text is treated as empty, and rows with a null conv_id form
one conversation. Text is never truncated. A conversation that violates the template's role order is still formatted,
but flagged. Empty input produces empty output.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_STATE = "<start>"
TURNS_PER_BLOCK = 4096
ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's formatting rules and its transitions in the state machine that validates turn order.

    `follows` lists the allowed previous states, and `may_end` says whether a conversation may end with this role.
    """

    opening: str
    closing: str
    follows: tuple[str, ...]
    may_end: bool = False
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions, the conversation start marker, and three markers delimiting an unknown role's name and text."""

    roles: Mapping[str, Role]
    beginning: str = "<s>"
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        """Reject markers that would make formatted text ambiguous to parse."""
        openings = [role.opening for role in self.roles.values()] + [
            self.other_role[0],
            self.beginning,
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own")
        for first, second in product(self.markers, repeat=2):
            if len(first) < 2 or ESCAPE in first:
                raise ValueError(
                    f"The marker {first!r} needs two characters or more, and no backslash"
                )
            if (first != second and first in second) or any(
                second.startswith(first[n:]) for n in range(1, len(first))
            ):
                raise ValueError(f"The markers {first!r} and {second!r} overlap")

    @property
    def markers(self) -> list[str]:
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.beginning, *self.other_role, *role_markers})

    def escape(self, text: Column) -> Column:
        """Double each backslash, and escape each marker by inserting a backslash after its first character."""
        replacements = [
            (ESCAPE, 2 * ESCAPE),
            *((marker, marker[0] + ESCAPE + marker[1:]) for marker in self.markers),
        ]
        return reduce(
            lambda acc, replacement: F.replace(acc, *map(F.lit, replacement)),
            replacements,
            text,
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": Role("[SYS]", "[/SYS]", follows=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", follows=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[ANSWER]", "</s>", follows=("user", "tool"), may_end=True, loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    }
)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _lookup(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    return F.coalesce(
        *(F.when(key == name, value) for name, value in mapping.items()), F.lit(default)
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's position, its previous state, and its conversation's turn count.

    Conversations are partitioned into blocks of turn numbers so that a very large one is spread across tasks. Each
    block starts with a header row carrying the state and turn count from the preceding blocks.
    """
    normalized = turns.selectExpr(
        "conv_id",
        f"coalesce(turn div {TURNS_PER_BLOCK}, {2**63 - 1}L) AS block",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    block_stats = normalized.groupBy("conv_id", "block").agg(
        F.count("*").alias("turns"),
        F.max(F.struct("turn", "role"))["role"].alias("last_role"),
    )
    by_block = Window.partitionBy("conv_id").orderBy("block")
    block_headers = block_stats.select(
        "conv_id",
        "block",
        F.lag("last_role", default=START_STATE).over(by_block).alias("role"),
        (F.sum("turns").over(by_block) - F.col("turns")).alias("turns_before"),
        F.sum("turns")
        .over(
            by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("all"),
    )
    by_turn = Window.partitionBy("conv_id", "block").orderBy(
        F.asc_nulls_last("turns_before"), "turn", "role", "text"
    )
    ordered = normalized.unionByName(block_headers, allowMissingColumns=True).select(
        "conv_id",
        "role",
        "text",
        (
            F.first("turns_before").over(by_turn) + F.row_number().over(by_turn) - 2
        ).alias("position"),
        F.lag("role").over(by_turn).alias("state"),
        F.first("all").over(by_turn).alias("n_turns"),
    )
    return ordered.filter("text IS NOT NULL")


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one row per turn: conv_id, 0-based position, n_turns, role, fault, and `segments` of (text, loss).

    `fault` is null, 'unknown_role', 'out_of_order' if the role may not follow the previous one, or 'unfinished'
    if the conversation may not end with it. No task needs to hold an entire conversation.
    """
    role = F.col("role")

    def get_role_attr(attribute: str, default: object) -> Column:
        return _lookup(
            role,
            {name: getattr(spec, attribute) for name, spec in template.roles.items()},
            default,
        )

    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    transitions = {
        name: F.col("state").isin(*spec.follows)
        for name, spec in template.roles.items()
    }
    is_allowed = _lookup(role, transitions, None)
    fault = (
        F.when(is_allowed.isNull(), "unknown_role")
        .when(~is_allowed, "out_of_order")
        .when(
            F.expr("position = n_turns - 1") & ~get_role_attr("may_end", False),
            "unfinished",
        )
    )
    name_prefix, name_suffix, other_closing = template.other_role
    opening = get_role_attr(
        "opening",
        F.concat(F.lit(name_prefix), template.escape(role), F.lit(name_suffix)),
    )
    segments = F.array(
        make_segment(
            F.concat(
                F.when(F.col("position") == 0, template.beginning).otherwise(""),
                opening,
            ),
            F.lit(False),
        ),
        make_segment(template.escape(F.col("text")), get_role_attr("loss", False)),
        make_segment(
            get_role_attr("closing", other_closing),
            get_role_attr("closing_loss", False),
        ),
    )
    formatted = _with_turn_positions(turns).withColumns(
        {"fault": fault, "segments": segments}
    )
    return formatted.select(
        "conv_id", "position", "n_turns", "role", "fault", "segments"
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one training example per conversation: conv_id, first `fault`, `segments`, and concatenated `text`.

    Each example is a single row, so use `format_turns` for conversations larger than a few hundred megabytes.
    """
    grouped = format_turns(turns, template).groupBy("conv_id")
    ordered = grouped.agg(
        F.sort_array(F.collect_list(F.struct("position", "fault", "segments"))).alias(
            "turns"
        )
    )
    examples = ordered.selectExpr(
        "conv_id",
        "get(array_compact(turns.fault), 0) AS fault",
        "flatten(turns.segments) AS segments",
    )
    return examples.withColumn("text", F.array_join("segments.text", ""))


def parse_conversation(
    text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of (role, text) structs."""
    name_prefix, name_suffix, other_closing = template.other_role
    role_by_opening = {role.opening: name for name, role in template.roles.items()}

    def build_alternation(*markers: str) -> str:
        return "|".join(rf"\Q{marker}\E" for marker in markers)

    def parse_turn(opening: Column, body: Column) -> Column:
        name, content = (
            F.split_part(body, F.lit(name_suffix), F.lit(part)) for part in (1, -1)
        )
        return F.struct(
            _lookup(opening, role_by_opening, unescape(name)).alias("role"),
            unescape(content).alias("text"),
        )

    closing_pattern = build_alternation(
        other_closing, *(role.closing for role in template.roles.values())
    )
    pattern = F.lit(
        f"(?s)({build_alternation(name_prefix, *role_by_opening)})(.*?)(?:{closing_pattern})"
    )
    return F.zip_with(
        F.regexp_extract_all(text, pattern, 1),
        F.regexp_extract_all(text, pattern, 2),
        parse_turn,
    )
