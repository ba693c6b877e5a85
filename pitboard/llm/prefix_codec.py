"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to the same two
tokens. Each prefix therefore has a single valid last token: the one that ends there and can follow the last
token of the preceding bytes. A table of last tokens gives the encoding of every prefix, grows by one
entry per appended byte, and changes only locally after an edit.
"""

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from math import inf
from os.path import commonprefix

import ahocorasick
import regex

_PAIR_CACHE_SIZE = 1 << 18
_START = -1


class PrefixCodec:
    """Incremental BPE encoder. ``ranks`` maps token bytes to ids, lowest merged first. Every byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._pattern = regex.compile(pattern)
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._halves = cache(self._last_merge)
        self._follows = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)

    def encode(self, text: str) -> list[int]:
        """Encode text to token ids. Each regex match is encoded separately, as one token if it is in the vocabulary."""
        ids = []
        for match in self._pattern.finditer(text):
            piece = match[0].encode()
            ids += (
                [self._ranks[piece]]
                if piece in self._ranks
                else self.trace(self.last_tokens(piece))
            )
        return ids

    def last_tokens(
        self, data: bytes, prefix_table: Sequence[int] = (_START,)
    ) -> list[int]:
        """Return the last token of each prefix, indexed by length. To append, pass the table of the existing bytes."""
        table = list(prefix_table)
        self._extend(table, data, len(data))
        return table

    def trace(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to recover the token ids."""
        ids, length = [], len(table) - 1
        while length:
            ids.append(table[length])
            length -= len(self._tokens[table[length]])
        return ids[::-1]

    def edit(
        self,
        data: bytes,
        table: Sequence[int],
        start: int,
        end: int,
        replacement: bytes,
    ) -> list[int]:
        """Return the last-token table after replacing ``data[start:end]`` with ``replacement``.

        An entry looks back at most the maximum token length. Once that many consecutive entries after
        the edit match the old table, the remaining entries can be reused.
        """
        edited = data[:start] + replacement + data[end:]
        shift = start + len(replacement) - end
        new_table = list(table[: start + 1])
        length = end + shift
        while (length := length + self._longest) < len(edited):
            self._extend(new_table, edited, length)
            if new_table[-self._longest :] == list(
                table[length - shift + 1 - self._longest : length - shift + 1]
            ):
                return new_table + list(table[length - shift + 1 :])
        return self.last_tokens(edited, new_table)

    def revise(
        self, old_text: str, old_table: Sequence[int], new_text: str
    ) -> tuple[list[int], list[int]]:
        """Return the table and token ids of ``new_text``, reusing the table of ``old_text``, which may be empty.

        A text's table has one entry per byte: the concatenated tables of its matches, each without its first entry.
        A match that starts at the same offset as an old one reuses all entries unaffected by the change.
        """
        old_pieces = dict(self._matches(old_text))
        table = []
        for start, piece in self._matches(new_text):
            # A match in the vocabulary is one token even if merges would not produce it, so its entries are not reusable.
            old_piece = (
                b""
                if old_pieces.get(start) in self._ranks
                else old_pieces.get(start, b"")
            )
            prefix_len = len(commonprefix([old_piece, piece]))
            suffix_len = len(
                commonprefix([old_piece[prefix_len:][::-1], piece[prefix_len:][::-1]])
            )
            old_entries = [_START, *old_table[start : start + len(old_piece)]]
            table += self.edit(
                old_piece,
                old_entries,
                prefix_len,
                len(old_piece) - suffix_len,
                piece[prefix_len : len(piece) - suffix_len],
            )[1:]
            table[-1] = self._ranks.get(piece, table[-1])
        return table, self.trace([_START, *table])

    def _matches(self, text: str) -> Iterator[tuple[int, bytes]]:
        start = 0
        for piece in filter(
            None, (match[0].encode() for match in self._pattern.finditer(text))
        ):
            yield start, piece
            start += len(piece)

    def _extend(self, table: list[int], data: bytes, stop: int) -> None:
        scan_start = max(len(table) - self._longest, 0)
        may_follow = self._follows
        next_end = len(table) - 1 - scan_start
        for end, (token, length) in self._endings.iter(
            data[scan_start:stop].decode("latin-1")
        ):
            if end == next_end and may_follow(table[-length], token):
                table.append(token)
                next_end += 1

    def _may_follow(self, left: int, right: int) -> bool:
        tokens = self._tokens
        if left == _START:
            return self._halves(right) is not None or self._merge(tokens[right])[0] == [
                tokens[right]
            ]
        if self._halves(left) is None or self._halves(right) is None:
            return self._merge(tokens[left] + tokens[right])[0] == [
                tokens[left],
                tokens[right],
            ]
        # Undo the merges at the token boundary, latest first. No merge across the boundary may take priority over them.
        rank_limit = inf
        while self._ranks.get(tokens[left] + tokens[right], inf) >= rank_limit:
            left_halves = self._halves(left)
            right_halves = self._halves(right)
            if left_halves and (left > right or not right_halves):
                rank_limit, left = left, left_halves[1]
            elif right_halves:
                rank_limit, right = right + 1, right_halves[0]
            else:
                return True
        return False

    def _last_merge(self, token: int) -> tuple[int, ...] | None:
        """Return the pair merged to form a token: ``()`` for a byte, None if merges in rank order do not produce it."""
        parts, merges = self._merge(self._tokens[token])
        ranks = [self._ranks[left + right] for left, right in merges]
        if len(parts) > 1 or ranks != sorted(ranks):
            return None
        return tuple(self._ranks[half] for half in merges[-1]) if merges else ()

    def _merge(self, data: bytes) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
        """Run naive BPE on a short byte string and return the tokens and the merges applied."""
        parts = [data[i : i + 1] for i in range(len(data))]
        merges = []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == inf:
                break
            i = ranks.index(min_rank)
            merges.append((parts[i], parts[i + 1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts, merges
