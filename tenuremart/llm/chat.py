"""Format chat message tables as training text with a valid role sequence."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tenuremart.llm.frames import add_row_index, expand_struct
from tenuremart.llm.role_repair import START_STATE, TurnRules
from tenuremart.llm.runtime import prepare_workers, scratch_tables
from tenuremart.operators.rows import union_all
from tenuremart.session import materialize

RENDERED_SCHEMA = (
    "n_messages int, n_merged int, n_relabelled int, n_inserted int, repair_cost double, "
    "roles array<string>, text string"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render turns. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def defused(self, text: str) -> str:
        """Escape turn delimiters by inserting a space, so a message cannot inject a turn."""
        for delimiter in (self.opening, self.closing):
            text = text.replace(delimiter, f"{delimiter[0]} {delimiter[1:]}")
        return text


def format_chats(
    messages: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = 1024,
) -> DataFrame:
    """Apply the minimum-cost role repair to each conversation and render it.

    `messages` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. The result
    has `conv_id`, `part` and the `RENDERED_SCHEMA` columns. Each conversation produces one row,
    unless it exceeds `part_messages` messages. It is then repaired as a whole but rendered in parts
    by separate tasks; concatenating the parts in order gives the full text.

    Messages are deduplicated and sorted by turn (nulls last), role and text. Null or unknown roles
    are inferred, null text is treated as empty, and all messages with a null `conv_id` form one
    conversation. Empty input produces no rows.
    """
    prepare_workers(messages.sparkSession)
    message = F.struct(F.isnull("turn").alias("unplaced"), "turn", "role", "text")
    # Wrap the join key in a struct to make it null-safe: null fields match, but bare nulls don't.
    messages = messages.select(
        F.struct("conv_id").alias("chat"), message.alias("message")
    )
    long_chats = messages.groupBy("chat").count().filter(F.col("count") > part_messages)
    long_chats = materialize(long_chats, "long-chats")
    parts = _collect_messages(
        messages.join(long_chats, "chat", "anti").withColumn("part", F.lit(0))
    )
    parts = parts.withColumn("first_state", F.lit(START_STATE))
    parts = parts.withColumn("last_state", F.lit(None).cast("string"))
    if not long_chats.isEmpty():
        long_chat_messages = messages.join(long_chats, "chat", "semi")
        parts = union_all(
            [parts, _split_into_parts(long_chat_messages, rules, part_messages)]
        )

    @F.udf(RENDERED_SCHEMA, useArrow=True)
    def render(messages, first_state, last_state):
        return _render_messages(messages, first_state, last_state, rules, template)

    rendered = expand_struct(parts, render("messages", "first_state", "last_state"))
    return rendered.select(
        "chat.conv_id", "part", *rendered.columns[len(parts.columns) :]
    )


def _collect_messages(messages: DataFrame) -> DataFrame:
    grouped = messages.repartition("chat", "part").groupBy("chat", "part")
    return grouped.agg(F.sort_array(F.collect_set("message")).alias("messages"))


def _split_into_parts(
    messages: DataFrame, rules: TurnRules, part_messages: int
) -> DataFrame:
    """Split long conversations into parts, each with its boundary states in the optimal repair.

    The per-conversation aggregation collects only one small cost matrix per part.
    """
    num_states = len(rules.states)

    @F.udf("array<double>", useArrow=True)
    def compute_transition_costs(labels):
        return (
            rules.transfer([rules.role_of(label) for label in labels]).ravel().tolist()
        )

    @F.udf("array<struct<first_state: string, last_state: string>>", useArrow=True)
    def find_boundary_states(matrices):
        path = rules.cheapest_path(
            [np.reshape(matrix, (num_states, num_states)) for matrix in matrices]
        )
        return list(zip(path, [*path[1:-1], None]))

    with scratch_tables(messages.sparkSession) as store:
        messages = add_row_index(
            messages.distinct(), ["chat", "message"], "place", store
        )
        chat_offsets = store(
            messages.groupBy("chat").agg(F.min("place").alias("origin"))
        )
        part_index = F.floor((F.col("place") - F.col("origin")) / part_messages).cast(
            "int"
        )
        parts = store(
            _collect_messages(
                messages.join(chat_offsets, "chat").withColumn("part", part_index)
            )
        )
        costs = parts.select(
            "chat", "part", compute_transition_costs("messages.role").alias("costs")
        )
        sorted_costs = F.sort_array(F.collect_list(F.struct("part", "costs")))
        costs = costs.groupBy("chat").agg(sorted_costs["costs"].alias("matrices"))
        states = costs.select(
            "chat",
            F.posexplode(find_boundary_states("matrices")).alias("part", "states"),
        )
        states = states.select("chat", "part", "states.*")
        return materialize(parts.join(states, ["chat", "part"]), "chat-parts")


def _render_messages(
    messages: Sequence[Row],
    first_state: str,
    last_state: str | None,
    rules: TurnRules,
    template: ChatTemplate,
) -> tuple:
    """Repair and render one part of a conversation as a `RENDERED_SCHEMA` row.

    A turn is closed when the next one opens, so a part can continue the previous part's last turn.
    """
    input_roles = [rules.role_of(message["role"]) for message in messages]
    edits, trailing_roles = rules.repair(input_roles, first_state, last_state)
    roles, fragments = [], []

    def open_turns(*new_roles: str) -> None:
        for role in new_roles:
            if roles or first_state != START_STATE:
                fragments.append(f"{template.closing}\n")
            fragments.append(f"{template.opening}{role}\n")
            roles.append(role)

    for message, edit in zip(messages, edits):
        if edit.merged:
            fragments.append(template.between_merged)
        else:
            open_turns(*edit.inserted, edit.role)
        fragments.append(template.defused(message["text"] or ""))
    if last_state is None:
        open_turns(*trailing_roles)
        fragments.append(f"{template.closing}\n")
    return (
        len(messages),
        sum(edit.merged for edit in edits),
        sum(edit.role != role for edit, role in zip(edits, input_roles)),
        sum(len(edit.inserted) for edit in edits) + len(trailing_roles),
        float(
            sum(edit.cost for edit in edits) + rules.insert_cost * len(trailing_roles)
        ),
        roles,
        "".join(fragments),
    )
