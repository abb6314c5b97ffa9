"""Declarative chat template: allowed role transitions, turn markup and loss masking."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

# Sink state entered on an invalid turn. It has no outgoing transitions.
INVALID_STATE = "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. Defaults to ChatML with an optional system turn, then alternating user and assistant turns.

    `transitions` defines the state machine, mapping each state and allowed role to the next state.
    A turn has three segments: `header` with the role, the text, and `footer`. `loss` maps each role to the
    segments included in the training loss. In roles and texts, `escape` is doubled and is inserted after the
    first character of every `control` string, so no control string remains and the escaping is reversible.
    """

    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )
    start: str = "start"
    accepting: tuple[str, ...] = ("answered",)
    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    loss: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"assistant": ("text",)}
    )
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape in self.header + self.footer + "".join(
            self.control
        ):
            raise ValueError(
                "the escape must be one character that the markup doesn't use"
            )
        # Prevent a control string from forming across the boundary between a text and the footer.
        if any(len(marker) < 2 or marker[0] in marker[1:] for marker in self.control):
            raise ValueError(
                "a control string needs two characters or more, and must not repeat its first"
            )
        if (
            not self.footer.startswith(self.control)
            or not self.header.partition("{role}")[2]
        ):
            raise ValueError(
                "the footer must begin with a control string, and the header go on after {role}"
            )

    @property
    def states(self) -> list[str]:
        targets = (
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        )
        return list(
            dict.fromkeys([self.start, *self.transitions, *targets, INVALID_STATE])
        )

    def step(self, state: str, role: str) -> str:
        return self.transitions.get(state, {}).get(role, INVALID_STATE)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Return a turn's header, text and footer, each with its loss flag."""
        prefix, _, suffix = self.header.partition("{role}")
        escaped_role = self._escaped(role).replace(suffix[0], self.escape + suffix[0])
        parts = {
            "header": prefix + escaped_role + suffix,
            "text": self._escaped(text),
            "footer": self.footer,
        }
        return [
            (content, part in self.loss.get(role, ()))
            for part, content in parts.items()
        ]

    def read_turn(self, formatted: str) -> tuple[str, str, str] | None:
        """Parse the leading turn of `formatted` into (role, text, remainder), or return None if it is incomplete."""
        match = self._turn.match(formatted) if self.footer in formatted else None
        return match and (
            self.unescaped(match[1]),
            self.unescaped(match[2]),
            formatted[match.end() :],
        )

    def unescaped(self, text: str) -> str:
        return (
            re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)
            if self.escape in text
            else text
        )

    def _escaped(self, text: str) -> str:
        text = text.replace(self.escape, 2 * self.escape)
        for marker in self.control:
            text = text.replace(marker, marker[0] + self.escape + marker[1:])
        return text

    @cached_property
    def _turn(self) -> re.Pattern:
        prefix, _, suffix = map(re.escape, self.header.partition("{role}"))
        escape = re.escape(self.escape)
        footer = re.escape(self.footer)
        return re.compile(
            f"{prefix}((?:{escape}.|[^{escape}])*?){suffix}(.*?){footer}", re.DOTALL
        )
