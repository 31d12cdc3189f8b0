"""Batch inference with a caller-supplied language model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.functions.text import PLACEHOLDER, trim_to_null

# A model returns one reply per prompt, or None for a refusal. It is pickled and sent to the executors.
Model = Callable[[Sequence[str]], Sequence[str | None]]

# Health check input that any working model should handle.
PROBE_TEXT = "Water boils at one hundred degrees."

# Minimum tasks per core, even for small runs, so that an interruption loses only part of the work.
_TASKS_PER_CORE = 4


class ModelUnavailableError(RuntimeError):
    """Raised when the model fails regardless of the prompt."""


@dataclass(frozen=True)
class PromptTemplates:
    """Prompt templates for both stages. ``{text}`` is the paragraph in ``explain`` and its explanation in ``cloze``.

    ``explain`` also accepts the alias ``{text_content}``, and ``cloze`` accepts ``{explained_text}``. All other braces
    are treated as literal text.
    """

    explain: str = "Explain simply, in Italian:\n---\n{text}\n---"
    cloze: str = (
        "Rewrite this as one Italian sentence, hiding each key term in a numbered gap"
        " such as {{c1::term}} or {{c2::term}}. Give only the sentence:\n---\n{text}\n---"
    )

    def __post_init__(self):
        for stage, alias in (
            ("explain", "{text_content}"),
            ("cloze", "{explained_text}"),
        ):
            template = getattr(self, stage).replace(alias, PLACEHOLDER)
            if PLACEHOLDER not in template:
                raise ValueError(
                    f"the {stage} template has neither {PLACEHOLDER} nor {alias}"
                )
            object.__setattr__(self, stage, template)


def repartition_prompts(
    prompts: DataFrame, num_prompts: int, max_partition_rows: int
) -> DataFrame:
    """Repartition prompts to at most roughly ``max_partition_rows`` rows per partition.

    Partitions are sized by row count because a model call costs far more than the prompt's byte size suggests.
    """
    min_partitions = min(
        num_prompts,
        _TASKS_PER_CORE * prompts.sparkSession.sparkContext.defaultParallelism,
    )
    return prompts.repartition(
        max(ceil(num_prompts / max_partition_rows), min_partitions, 1), "prompt_id"
    )


def run_inference(
    prompts: DataFrame, model: Model, probe_prompt: str, batch_size: int = 64
) -> DataFrame:
    """Return the trimmed ``reply`` for each ``(prompt_id, prompt)`` row, or null if it was refused, empty or failed.

    When a batch fails, ``probe_prompt`` is sent as a health check. If the check passes, the batch is retried one prompt
    at a time, so a failure affects only its own row. Otherwise the task emits the replies it has so far, appends a row
    describing the ``outage``, and stops calling the model. Later tasks in the same Python worker also skip the model,
    so an outage costs only a few calls per core, regardless of how many prompts are pending.
    """
    # Circuit breaker state: each Python worker has its own copy of this list, which persists across tasks.
    outages = prompts.sparkSession.sparkContext.broadcast([])
    schema = pa.schema(dict.fromkeys(("prompt_id", "reply", "outage"), pa.string()))

    def call_model(batch: Sequence[str], retry: bool = True) -> Iterator[str | None]:
        try:
            replies = [
                reply if isinstance(reply, str) else None
                for _, reply in zip(batch, model(batch), strict=True)
            ]
        except Exception as exc:
            model([probe_prompt])
            logging.getLogger(__name__).warning(
                "the model failed on %d prompt(s): %r", len(batch), exc
            )
            replies = (
                (
                    reply
                    for prompt in batch
                    for reply in call_model([prompt], retry=False)
                )
                if retry
                else [None]
            )
        yield from replies

    def infer_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            rows = []
            try:
                for batch in batched(
                    () if outages.value else record_batch.to_pylist(), batch_size
                ):
                    for row, reply in zip(
                        batch, call_model([row["prompt"] for row in batch])
                    ):
                        rows.append(row | {"reply": reply})
            except Exception as exc:
                outages.value.append({"outage": repr(exc)})
            yield pa.RecordBatch.from_pylist(rows + outages.value, schema)

    return prompts.mapInArrow(infer_partition, from_arrow_schema(schema)).withColumn(
        "reply", trim_to_null("reply")
    )
