"""Synthetic training examples for the secret tagger, generated without real credentials.

Random secrets in common formats and hard negatives (harmless lookalikes) are injected into corpus
passages. The passages give the tagger in-domain examples of ordinary text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# In a template, the placeholder <a20-40> expands to 20 to 40 random characters from alphabet "a".
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "A": string.ascii_uppercase + string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "l": string.ascii_lowercase,
    "L": string.ascii_uppercase,
    "d": string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Prefixed keys are identifiable by format alone; generic keys need one of the contexts below.
_PREFIXED_KEY_TEMPLATES = """ghp_<a36> glpat-<u20> sk_live_<a24-32> sk-<a32-48> xoxb-<d12>-<d12>-<a24>
    AIza<u35> AKIA<A16> hf_<a34> eyJ<u17-33>.eyJ<u30-60>.<u43> <l2-4>_<a28-40>""".split()
_GENERIC_KEY_TEMPLATES = """<a10-20> <a20-44> <b40> <b42>== <u20-43> <x32-64> <X32-40>
    <L1><l4-8><d2-4><a1-3>""".split()
_SECRET_CONTEXTS = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "the password is {}",
    "my api key is {}.",
    "log in with passphrase {} and",
    "use the token {} to",
    "--password {}",
    "pwd={};",
    "export ACCESS_KEY={}",
    "SECRET_KEY = '{}'",
    'token = "{}"',
    "password: {}",
    '"credential": "{}",',
    "postgres://<l4-8>:{}@<l4-8>.example.com/<l5>",
    "\n-----BEGIN PRIVATE KEY-----\n{}\n",
)
_HARD_NEGATIVE_TEMPLATES = (
    "id <x8>-<x4>-<x4>-<x4>-<x12>",
    "commit <x7-12>",
    "order <A6-10>",
    "color: #<x6>;",
    "version = <d1>.<d1-2>.<d1-2>",
    "https://<l5-9>.example.com/<l3-8>/<l4-8>-<l3-8>?page=<d1-3>",
    "/usr/<l3-6>/<l4-8><d1-2>/<l4-9>_<l3-6>.<l3>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "<l3-6><L1><l3-7><L1><l3-7>(<l1-5>)",
    "<L1><l3-7><L1><l3-7><L1><l3-9><d0-2>",
    "<L3-8>_<L3-8>=<l3-9>",
    '"<l3-8>": "<l4-12>",',
    "timeout: <d2-6>",
    "the password is <l2-10> <l2-8>",
    "use the token <l2-10> to",
    "the key is <l2-10>.",
    "password = ${<L4-8>_<L4-8>}",
    "<l3-9>.<d2>@<l4-8>.example.org",
    "<d6-18>",
)


class LabelledExample(NamedTuple):
    """A text and the ``(start, end)`` code point offsets of each secret in it."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[LabelledExample]:
    """Yield ``count`` examples, each with one secret and several hard negatives.

    Every fourth example mimics a config file; all of them do if ``passages`` is empty.
    """
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    def render_random_template(templates: Sequence[str]) -> str:
        return _PLACEHOLDER_PATTERN.sub(expand_placeholder, rng.choice(templates))

    for index in range(count):
        is_prose = bool(passages) and index % 4 > 0
        parts = (
            rng.choice(passages).split(" ")[: 2 ** rng.randint(2, 9)]
            if is_prose
            else []
        )
        for _ in range(2 if is_prose else 5):
            parts.insert(
                rng.randint(0, len(parts)),
                render_random_template(_HARD_NEGATIVE_TEMPLATES),
            )
        is_prefixed = rng.random() < 0.4
        context = (
            "{}"
            if is_prefixed and rng.random() < 0.6
            else render_random_template(_SECRET_CONTEXTS)
        )
        secret = render_random_template(
            _PREFIXED_KEY_TEMPLATES if is_prefixed else _GENERIC_KEY_TEMPLATES
        )
        left_context, right_context = context.split("{}")
        position = rng.randint(0, len(parts))
        sep = " " if is_prose else "\n"
        before = sep.join([*parts[:position], left_context])
        after = sep.join([right_context, *parts[position:]])
        yield LabelledExample(
            before + secret + after, [(len(before), len(before) + len(secret))]
        )
