"""A mock language model for full-scale dry runs of the card pipeline without inference costs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from gleanery.functions.text import PLACEHOLDER, WHITE_SPACE
from gleanery.operators.cards.inference import PromptTemplates

_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE}]+")


@dataclass(frozen=True)
class MockModel:
    """Simulates real model failures: refusals, missing braces, missing cloze deletions and empty replies.

    The failure mode depends only on the input length, so runs are deterministic. Set ``stages`` below 2 to simulate an
    outage. Replies are derived from the text substituted into the template; set ``whole_prompt`` to derive them from
    the full prompt instead, so that the template wording affects the output.
    """

    prompts: PromptTemplates = PromptTemplates()
    stages: int = 2
    whole_prompt: bool = False

    def __call__(self, batch: Sequence[str]) -> list[str | None]:
        return [self._reply(prompt) for prompt in batch]

    def _reply(self, prompt: str) -> str | None:
        paragraph = _extract_prompt_input(prompt, self.prompts.explain)
        if self.stages < (2 if paragraph is None else 1):
            raise ConnectionError("the rehearsal model is down")
        if paragraph is not None:
            paragraph = prompt if self.whole_prompt else paragraph
            return (
                None
                if len(paragraph) % 29 == 0
                else " ".join(_WORD_PATTERN.findall(paragraph)[:20])
            )
        explanation = (
            prompt
            if self.whole_prompt
            else _extract_prompt_input(prompt, self.prompts.cloze)
        )
        first_word, sep, rest = explanation.partition(" ")
        cloze = "{c1::" + first_word + "}"
        return (cloze + sep + rest, "{" + cloze + "}" + sep + rest, explanation, "")[
            len(explanation) % 4
        ]


def _extract_prompt_input(prompt: str, template: str) -> str | None:
    prefix, _, suffix = template.partition(PLACEHOLDER)
    matches_template = prompt.startswith(prefix) and prompt.endswith(suffix)
    return (
        prompt.removeprefix(prefix).removesuffix(suffix) if matches_template else None
    )


MOCK_MODEL = MockModel()
