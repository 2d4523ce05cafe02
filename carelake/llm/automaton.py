"""A generalised suffix automaton over sequences of words."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class Automaton:
    """All word sequences that occur in a set of items, and the items each occurs in.

    A state stands for sequences that end at the same places. ``match`` streams a text's
    words through it, keeping the longest ending that occurs in any item. Sequences of
    ``window`` words count as occurrences; so does a whole item that is shorter.
    """

    window: int
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: list[set[int]] = field(default_factory=lambda: [set()])
    whole: list[tuple[tuple[int, int], ...]] = field(default_factory=lambda: [()])
    shortest: int = 0

    def _state(self, length: int, link: int, next_: dict[int, int]) -> int:
        self.next.append(next_)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        self.whole.append(())
        return len(self.next) - 1

    def _split(self, above: int, word: int) -> int:
        """Gives the sequences of ``above`` followed by ``word`` a state of their own."""
        old = self.next[above][word]
        if self.length[old] == self.length[above] + 1:
            return old
        new = self._state(self.length[above] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while above >= 0 and self.next[above].get(word) == old:
            self.next[above][word] = new
            above = self.link[above]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    @classmethod
    def build(cls, sequences: dict[int, list[int]], window: int) -> "Automaton":
        made = cls(window)
        for words in sequences.values():
            last = 0
            for word in words:
                last = made._extend(last, word)
        for item, words in sequences.items():
            state = 0
            for word in words:
                state = made.next[state][word]
                made.items[state].add(item)
            if 0 < len(words) < window:
                made.whole[state] += ((len(words), item),)
        by_length = sorted(range(1, len(made.next)), key=made.length.__getitem__)
        for state in reversed(by_length):
            if made.length[made.link[state]] >= window:  # shorter sequences never name items
                made.items[made.link[state]] |= made.items[state]
        for state in by_length:
            made.whole[state] += made.whole[made.link[state]]
        made.shortest = min([window, *(len(words) for words in sequences.values() if words)])
        return made

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of occurrences (first word, end) in order of their ends, and the items they belong to."""
        spans, found = [], set()
        state = size = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            if size >= self.window:
                spans.append((at - self.window, at))
                above = state
                while self.length[self.link[above]] >= self.window:
                    above = self.link[above]
                found |= self.items[above]
            for length, item in self.whole[state]:
                if length <= size:
                    spans.append((at - length, at))
                    found.add(item)
        return spans, found
