"""The fixed dimensions of a training sample."""

from dataclasses import dataclass

PAD_ID = 0
TITLE_LEN = 30
HIST_SLOTS = 50


@dataclass(frozen=True)
class SampleShape:
    """The number of tokens per title and titles per history, including padding."""

    title_len: int = TITLE_LEN
    hist_slots: int = HIST_SLOTS

    def __post_init__(self) -> None:
        if min(self.title_len, self.hist_slots) < 1:
            raise ValueError(f"sample dimensions must be positive, got {self}")
