"""Decoding a page's embedded state payload.

A payload is a flat JSON array of slots; integers inside objects and lists
point at other slots. Following those references to any depth is more than
Spark expressions can state, so this one step runs as a small Python helper
over Arrow batches (`mapInArrow`). Finding the candidate
scripts happens before, in the JVM, so only candidate texts reach Python.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task, so executors need no install of
# the package. The functions below therefore reference no other module of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADVERTS_TYPE = pa.list_(pa.struct([("slot", pa.int32()), ("advert", pa.string())]))


BROKEN = object()  # stands for a slot whose references never end
ROWS_AT_ONCE = 16
# Slots may share slots, and each use writes them out in full. An advert that
# takes more characters than this counts as unresolvable.
LONGEST = 4 << 20


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def first_payload(candidates) -> list | None:
    """The first candidate text that parses whole as a JSON array."""
    for text in candidates or ():
        try:
            slots = json.loads(text, parse_constant=_no_constant)
        except (ValueError, RecursionError):
            continue
        if isinstance(slots, list):
            return slots
    return None


class SlotTexts:
    """JSON text of slots with all references filled in.

    Slots are written bottom-up off a work list, each one once. A slot that is
    needed while it waits for its own parts belongs to a cycle; it and all that
    need it are BROKEN, as are slots that grow too long. So chains may have any
    length.
    """

    def __init__(self, slots: list, sentinels: dict, wrappers: frozenset):
        self.slots, self.wrappers = slots, wrappers
        self.fixed = {number: json.dumps(value) for number, value in sentinels.items()}
        self.texts: dict[int, object] = {}

    def target(self, value) -> int | None:
        """The slot that a value inside an object or list points at, if any."""
        if type(value) is int and value not in self.fixed and 0 <= value < len(self.slots):
            return value
        return None

    def parts(self, item) -> list:
        """The values that a slot's text is made of."""
        if isinstance(item, dict):
            return list(item.values())
        if isinstance(item, list):
            return item[1:2] if self.is_wrapper(item) else item
        return []

    def is_wrapper(self, item: list) -> bool:
        return bool(item) and isinstance(item[0], str) and item[0] in self.wrappers

    def write(self, item) -> object:
        """A slot's text, once the texts of all slots it points at are known."""
        texts = []
        for value in self.parts(item):
            to = self.target(value)
            if to is not None:
                text = self.texts[to]
            elif type(value) in (int, float) and value in self.fixed:
                text = self.fixed[value]
            else:
                text = json.dumps(value)
            if text is BROKEN:
                return BROKEN
            texts.append(text)
        if sum(map(len, texts)) > LONGEST:
            return BROKEN
        if isinstance(item, dict):
            return "{" + ", ".join(f"{json.dumps(k)}: {t}" for k, t in zip(item, texts)) + "}"
        if isinstance(item, list):
            return (texts or ["null"])[0] if self.is_wrapper(item) else "[" + ", ".join(texts) + "]"
        return json.dumps(item)

    def text(self, slot: int) -> object:
        work, waiting, written, size = [slot], set(), [], 0
        while work:
            at = work[-1]
            if at in self.texts:
                work.pop()
                continue
            needed = {to for value in self.parts(self.slots[at]) if (to := self.target(value)) is not None}
            if at not in waiting:
                waiting.add(at)
                if needed & waiting:
                    self.texts[at] = BROKEN
                else:
                    work += needed - self.texts.keys()
                    continue
            else:
                self.texts[at] = text = self.write(self.slots[at])
                written.append(at)
                size += 0 if text is BROKEN else len(text)
                if size > LONGEST:  # frees what this advert took; others need less
                    for done in written:
                        del self.texts[done]
                    return BROKEN
            waiting.discard(at)
            work.pop()
        return self.texts[slot]


def decode_adverts(slots: list, sentinels: dict, wrappers) -> tuple[list[tuple[int, str]], int]:
    """(slot, resolved advert as JSON) for every top-level object slot with
    both `guid` and `title` keys, in slot order. An advert that cannot be
    resolved is left out alone; the second result counts those."""
    texts = SlotTexts(slots, sentinels, frozenset(wrappers))
    adverts = [i for i, item in enumerate(slots) if isinstance(item, dict) and "guid" in item and "title" in item]
    found = [(i, text) for i in adverts if (text := texts.text(i)) is not BROKEN]
    return found, len(adverts) - len(found)


def make_decoder(sentinels: dict, wrappers, with_adverts: bool = True):
    """A `mapInArrow` body that replaces the `candidates` column with
    `slot_count` (NULL when no payload was found), `adverts` (empty unless
    `with_adverts`) and `dropped`, the adverts that could not be resolved; other columns pass through unchanged. A few pages are held
    as Python objects at a time."""
    sentinels, wrappers = dict(sentinels), tuple(wrappers)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            counts, adverts, dropped = [], [], []
            for candidates in batch.column("candidates").to_pylist():
                slots = first_payload(candidates)
                counts.append(None if slots is None else len(slots))
                if slots is None or not with_adverts:
                    adverts.append([])
                    dropped.append(0)
                    continue
                found, lost = decode_adverts(slots, sentinels, wrappers)
                adverts.append([{"slot": s, "advert": a} for s, a in found])
                dropped.append(lost)
            keep = [name for name in batch.schema.names if name != "candidates"]
            arrays = [batch.column(name) for name in keep]
            arrays += [pa.array(counts, pa.int32()), pa.array(adverts, ADVERTS_TYPE), pa.array(dropped, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["slot_count", "adverts", "dropped"])

    return decode_batches


DECODED_FIELDS = "slot_count int, adverts array<struct<slot:int, advert:string>>, dropped int"
