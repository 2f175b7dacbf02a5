"""What a log looks like: its fields, its action codes and the sequence that jobs look for."""

from __future__ import annotations

from dataclasses import dataclass

#: The fields that the jobs read, in the order of the standard format.
FIELDS = ("user_id", "event_date", "event_time", "action_code", "used_text", "flag_text", "returned_text")


@dataclass(frozen=True)
class LogFormat:
    """A format of comma-separated records that every log job accepts.

    fields: all fields in order, those of FIELDS once each; any other name
    stands for a field that no job reads.  code_length: symbols in an action
    code.  symbols: the characters it may hold.  sequence: what the sequence
    jobs look for in it.
    """

    fields: tuple[str, ...] = FIELDS
    code_length: int = 4
    symbols: str = "0123456789lmnopq"
    sequence: str = "01"

    def __post_init__(self) -> None:
        if sorted(f for f in self.fields if f in FIELDS) != sorted(FIELDS):
            raise ValueError(f"a format needs each of {', '.join(FIELDS)} once, not {', '.join(self.fields)}")
        if len(set(self.symbols)) != len(self.symbols):
            raise ValueError(f"a symbol occurs twice in {self.symbols!r}")


STANDARD = LogFormat()
