"""A table of the words a Python worker has met, so that each is worked out once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice

#: Characters of words that a table remembers before it starts afresh.  Texts without
#: spaces are long words that hardly ever return, so a number of words is no bound.
MOST_CHARACTERS = 16_000_000

_kept: dict = {}


def kept(key, make: Callable):
    """``make()``, kept for this worker's later tasks until another key or :func:`release` frees it.

    Spark reuses Python workers, so a vocabulary and its words outlive a task.
    One worker holds one of them at a time.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Free what :func:`kept` holds; operators without a vocabulary call it to have the memory."""
    _kept.clear()


def portions(words: list[str], size: Callable[[str], int], most: int) -> Iterator[list[str]]:
    """The words in order, in lists that end where their sizes add up to ``most``."""
    part, total = [], 0
    for word in words:
        part.append(word)
        total += size(word)
        if total >= most:
            yield part
            part, total = [], 0
    if part:
        yield part


class WordTable:
    """Numbers words in order of first sight and keeps what ``learn`` returns for them.

    ``learn`` takes a list of new words and returns one or more lists of
    results, word by word; ``columns`` holds them by word number.  When the
    table has grown beyond ``most`` words, or MOST_CHARACTERS, it starts afresh.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[list, ...]], most: int):
        self.learn, self.most = learn, most
        self._forget()

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._known = self._characters = 0
        self.columns: tuple[list, ...] = ()

    def numbers(self, texts: list[list[str]]) -> list[list[int]]:
        """The word numbers of each text; valid in ``columns`` until the next call."""
        if self._known > self.most or self._characters > MOST_CHARACTERS:
            self._forget()
        found = [list(map(self._numbers.__getitem__, words)) for words in texts]
        new = list(islice(reversed(self._numbers), len(self._numbers) - self._known))[::-1]
        if new or not self.columns:
            learned = self.learn(new)
            self.columns = self.columns or tuple([] for _ in learned)
            for column, values in zip(self.columns, learned, strict=True):
                column.extend(values)
            self._known += len(new)
            self._characters += sum(map(len, new))
        return found
