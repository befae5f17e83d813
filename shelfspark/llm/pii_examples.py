"""Made-up personal and other numbers in the surroundings of real texts, from which the detector of personal data learns.

No collection of labelled personal data is needed: numbers are drawn at random, written in usual formats and
put into texts of the corpus. Numbers of other kinds, such as dates, order numbers and prices, are the
counter-examples. In a format ``d`` stands for a digit and ``h`` for a hexadecimal one.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

PHONES = [
    "(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "ddd ddd dddd", "(ddd)ddd-dddd", "1-ddd-ddd-dddd", "+d (ddd) ddd-dddd", "+dd ddd ddddddd",
    "+dd (0)dd dddd dddd", "00dd ddd ddddddd", "0dd dddd dddd", "0dddd dddddd", "0dddd/dddddd", "0ddd-ddddddd", "0d dd dd dd dd", "0d.dd.dd.dd.dd", "(0ddd) ddd dddd",
]
CARDS = ["dddd dddd dddd dddd", "dddd-dddd-dddd-dddd", "dddd.dddd.dddd.dddd", "dddddddddddddddd", "dddd  dddd  dddd  dddd", "dddd/dddd/dddd/dddd", "dddd - dddd - dddd - dddd"]
OTHERS = [
    "dddd-dd-dd", "dd.dd.dddd", "dd/dd/dddd", "dddd-dd-dd dd:dd", "dddd-dd-dd dd.dd", "dddd-dddd", "dddd/dddd", "dddd dddd", "ddd-ddddddd-ddddddd", "ddddddd", "dddddddd",
    "dddddddddd", "dddddddddddd", "ddddddddddddddddd", "dd-dddddd", "dddd-dddddd", "dddddd-dd", "978-d-ddd-ddddd-d", "978ddddddddd", "d ddd ddd", "dd ddd ddd.dd", "d.ddd.ddd",
    "ddd.ddd.ddd", "d.dd.dddd", "dd.dddddd", "dddd dddd dddd dddd", "dddddddddddddddd", "dddd-dddd-dddd-dddd", "hhhhhhhhhhhhhhhhhhhh", "hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh",
]
NAMES = ["anna", "j.smith", "info", "max_muster", "r2d2", "li-wei"]
ATS = [" @ ", " (at) ", "(at)", " [at] ", "[at]"]
HOSTS = ["mail.org", "example.com", "post.co.uk", "uni (dot) edu", "firma[dot]de", "web [dot] net"]
CUES = {
    "email": ["mail: ", "e-mail ", "contact "], "ip": ["ip ", "host ", "address "], "card": ["card ", "visa ", "paid with "],
    "phone": ["tel. ", "phone: ", "call ", "fax ", "mobile "], "other": ["order ", "invoice no. ", "id ", "ISBN ", "on ", "version ", "key=", "total "],
}
DRAWN = ("email", "ip", "card", "phone", "phone", "other", "other", "other")
AROUND = 40  # characters of a text kept on either side


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def written(form: str, rng: random.Random) -> str:
    """A format with random digits; the first is no zero unless the format has one."""
    out = [rng.choice("0123456789abcdef") if c == "h" else rng.choice("0123456789") if c == "d" else c for c in form]
    if form[0] == "d":
        out[0] = rng.choice("123456789")
    return "".join(out)


def with_luhn(number: str, valid: bool) -> str:
    """The number with its last digit set so that its check sum is right, or wrong."""
    digits = "".join(c for c in number if c.isdigit())
    last = next(d for d in range(10) if luhn(f"{digits[:-1]}{d}"))
    return number[:-1] + str(last if valid else (last + 1 + int(digits[-1]) % 8) % 10)


def made_up(kind: str, rng: random.Random) -> str:
    if kind == "email":
        return rng.choice(NAMES) + rng.choice(ATS) + rng.choice(HOSTS)
    if kind == "ip":
        return rng.choice([" . ", ". ", " ."]).join(str(rng.randrange(20, 256)) for _ in range(4))
    if kind == "card":
        return with_luhn(written(rng.choice(CARDS), rng), True)
    if kind == "phone":
        return written(rng.choice(PHONES), rng)
    number = written(rng.choice(OTHERS), rng)
    return with_luhn(number, False) if number.replace(" ", "").replace("-", "").isdigit() and sum(map(str.isdigit, number)) == 16 else number


def examples(seed: str, text: str, one: bool) -> Iterator[tuple[str, str, tuple[int, int]]]:
    """(kind, text, span) of made-up values in places of ``text``: all of ``DRAWN``, or ``one`` of them, as ``seed`` decides."""
    rng = random.Random(seed)
    for kind in [rng.choice(DRAWN)] if one else DRAWN:
        at = text.find(" ", rng.randrange(len(text) + 1))
        at = len(text) if at < 0 else at
        before = text[max(0, at - AROUND) : at] + " "
        if rng.random() < 0.5:
            before += rng.choice(CUES[kind])
        elif kind in ("card", "phone") and rng.random() < 0.3:
            before += f"{rng.randrange(1, 100)} "
        value = made_up(kind, rng)
        yield kind, before + value + (text[at : at + AROUND] or rng.choice(["", ".", ", "])), (len(before), len(before) + len(value))
