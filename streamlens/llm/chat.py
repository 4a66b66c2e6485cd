"""Chat formatting by a declarative template, in built-in expressions.

A finite-state machine over the roles tells whether turns follow the template's
order.  Each turn becomes three segments: its opening, its text and its closing;
each segment says whether it bears loss.  Control strings inside texts are
escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Opening and closing marks by role, the roles that bear loss, and which role may follow which.

    A mark is ``[`` or ``<``, a name and its closing bracket.  Roles without marks
    are written as ``[TURN:role]`` and ``[/TURN]``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    loss: tuple[str, ...] = ("assistant",)
    order: tuple[tuple[str, str], ...] = (
        ("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))
    final: tuple[str, ...] = ("assistant",)

    @property
    def inner(self) -> str:
        """A pattern for what follows a control string's first character."""
        names = sorted({m[1:] for pair in self.marks.values() for m in pair})
        return "(" + "|".join([*map(re.escape, names), r"TURN:", r"/TURN\]"]) + ")"

    def escaped(self, text: Column) -> Column:
        """Puts a backslash after the first character of each control string, also of one so escaped before."""
        return F.regexp_replace(text, r"([\[<])(\\*)" + self.inner, r"$1\\$2$3")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, r"([\[<])\\(\\*)" + self.inner, "$1$2$3")

    def opening(self, role: Column) -> Column:
        mark = F.concat(F.lit("[TURN:"), F.url_encode(role), F.lit("]"))
        for name, (a, _) in self.marks.items():
            mark = F.when(role == name, F.lit(a)).otherwise(mark)
        return F.concat(mark, F.lit(" "))

    def closing(self, role: Column) -> Column:
        mark = F.lit("[/TURN]")
        for name, (_, b) in self.marks.items():
            mark = F.when(role == name, F.lit(b)).otherwise(mark)
        return F.concat(F.lit(" "), mark, F.lit("\n"))

    def role(self, mark: Column) -> Column:
        role = F.url_decode(F.regexp_extract(mark, r"^\[TURN:([^\]]*)\]$", 1))
        for name, (a, _) in self.marks.items():
            role = F.when(mark == a, F.lit(name)).otherwise(role)
        return role

    def state(self, roles: Column) -> Column:
        """``complete``, ``open`` (a closing role is still to come) or ``out of order``."""
        steps = F.create_map(*[F.lit(x) for a, b in self.order for x in (f"{a}\n{b}", b)])
        last = F.aggregate(roles, F.lit("start"), lambda s, r: F.coalesce(
            F.try_element_at(steps, F.concat(s, F.lit("\n"), r)), F.lit("\n")))
        return F.when(last.isin(*self.final), "complete").when(last == "\n", "out of order").otherwise("open")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``segments`` (``text``, ``loss``), ``formatted``, which is
    the segments joined, and ``order``, the state in which the roles end.  Turns
    are sorted by number, role and text; repeated rows are repeated turns.  A null
    text or role is empty; turns without a conversation form one of their own.
    Turns are formatted before they are brought together.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.struct("turn", role.alias("role"), text.alias("text"), F.array(
        F.struct(template.opening(role).alias("text"), F.lit(False).alias("loss")),
        F.struct(template.escaped(text).alias("text"), role.isin(*template.loss).alias("loss")),
        F.struct(template.closing(role).alias("text"), F.lit(False).alias("loss"))).alias("segments"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    segments = F.flatten(F.col("turns.segments"))
    return chats.select("conv_id", segments.alias("segments"),
                        F.concat_ws("", F.transform(segments, lambda s: s["text"])).alias("formatted"),
                        template.state(F.col("turns.role")).alias("order"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    openings = "|".join([*(re.escape(a) for a, _ in template.marks.values()), r"\[TURN:[^\]]*\]"])
    closings = "|".join([*(re.escape(b) for _, b in template.marks.values()), r"\[/TURN\]"])
    turn = F.lit(rf"(?s)({openings}) (.*?) (?:{closings})\n")
    marks, texts = (F.regexp_extract_all(formatted, turn, F.lit(i)) for i in (1, 2))
    return F.zip_with(marks, texts, lambda m, t: F.struct(
        template.role(m).alias("role"), template.unescaped(t).alias("text")))


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text and loss flags."""
    chats = format_chats(turns, template).withColumn("back", read_turns(F.col("formatted"), template))
    under = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"])))
    said = F.concat_ws("", F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return chats.withColumn("under", under).select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("under").cast("long").alias("loss_chars"), F.sha2("under", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "order")
