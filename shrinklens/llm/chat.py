"""Turn conversations into training text by a declarative template.

The template says how a turn is marked, which roles are learnt from, and which role may
follow which. Role order is checked by a finite-state machine whose state is the last role.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers must start with `<|`, which the escaping keeps out of texts.

    `follows` lists the roles that may come after each role; "" is the start of the
    conversation, and a conversation may end after any role in `ends`.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    ends: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Put one more backslash between `<` and `|` wherever only backslashes stand between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line and holds no marker."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def valid_order(roles: Column, template: ChatTemplate = CHATML) -> Column:
    """Whether the state machine accepts the roles; it stays in `!` after a wrong one."""
    steps = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    state = F.aggregate(
        roles, F.lit(""), lambda last, role: F.when(F.array_contains(steps, F.concat(last, F.lit(">"), role)), role).otherwise(F.lit("!"))
    )
    return state.isin(*template.ends)


def format_chat(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conv_id with `valid` and `segments` (text, loss) that make up its text.

    Turns go by `turn`, ties by role and text; repeated rows are repeated turns. A null role
    or text is empty. Conversations with a wrong role order are formatted, too, but not
    `valid`. A conversation is one training text, so its turns come together in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), _escape_role(t["role"]), F.lit(template.role_end))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learnt)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    return turns.select(
        "conv_id",
        valid_order(F.col("turns.role"), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def chat_text(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(segments["text"], "")


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_chat(text: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    blocks = F.filter(F.split(text, rf"\Q{template.turn_end}\E", -1), lambda b: b != "")

    def turn(block: Column) -> Column:
        at = F.instr(block, template.role_end)
        role = F.substring(block, F.lit(len(template.turn_start) + 1), at - len(template.turn_start) - 1)
        return F.struct(
            _unescape_role(role).alias("role"),
            unescape(F.substring(block, at + len(template.role_end), F.char_length(block))).alias("text"),
        )

    return F.transform(blocks, turn)


def chat_digest(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: turns and text under the loss mask."""
    formatted = format_chat(conversations).withColumn("formatted", chat_text(F.col("segments")))
    turns = read_chat(F.col("formatted"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("turns", turns)
        .withColumn("learnt", learnt_text(F.col("segments")))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(told, 256).alias("turns_sha256"),
            F.char_length("learnt").cast("bigint").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("bigint").alias("formatted_chars"),
            "valid",
        )
    )
