"""Regex-free reference implementation of the secret scanner's candidate detection and feature extraction."""

from itertools import groupby, product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, whitespace

ALPHANUMERIC = ascii_letters + digits
NAMES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "credentials",
    "credential",
)
SERVICE_TOKEN_PREFIXES = (
    *(f"gh{kind}_" for kind in "pousr"),
    *(f"xox{kind}-" for kind in "abprs"),
    "sk_live_",
    "rk_live_",
    "AIza",
)


def _scan_while(text, at, charset, max_length=10**9, wanted=True):
    stop = min(len(text), at + max_length)
    while at < stop and (text[at] in charset) == wanted:
        at += 1
    return at


def _is_word_char(text, at):
    return 0 <= at < len(text) and text[at] in ALPHANUMERIC + "_"


# Each rule returns (value start, value end, next search offset) if it matches at the offset, or a falsy value if not.
def private_key(text, at):
    if text.startswith("-----BEGIN ", at):
        label_end = _scan_while(text, at + 11, ascii_uppercase + " ", 31)
        start = _scan_while(text, label_end + 5, whitespace)
        end = len(
            text[: _scan_while(text, start, ALPHANUMERIC + "+/=" + whitespace)].rstrip(
                whitespace
            )
        )
        if (
            text[: label_end + 5].endswith("PRIVATE KEY-----")
            and start > label_end + 5
            and end - start >= 3
        ):
            return start, end, end


def cloud_key(text, at):
    if (
        text.startswith(("AKIA", "ASIA"), at)
        and not _is_word_char(text, at - 1)
        and not _is_word_char(text, at + 20)
    ):
        return _scan_while(text, at, ascii_uppercase + digits) == at + 20 and (
            at,
            at + 20,
            at + 20,
        )


def service_token(text, at):
    if text.startswith(SERVICE_TOKEN_PREFIXES, at) and not _is_word_char(text, at - 1):
        prefix = next(
            token_prefix
            for token_prefix in SERVICE_TOKEN_PREFIXES
            if text.startswith(token_prefix, at)
        )
        end = _scan_while(text, at, ALPHANUMERIC + "_-")
        return end - at - len(prefix) >= 16 and (at, end, end)


def web_token(text, at):
    if text.startswith("eyJ", at) and not _is_word_char(text, at - 1):
        return (end := _scan_while(text, at, ALPHANUMERIC + "_.-")) - at >= 30 and (
            at,
            end,
            end,
        )


def url_password(text, at):
    if text.startswith("://", at):
        colon_pos = _scan_while(text, at + 3, whitespace + ":/@", wanted=False)
        end = _scan_while(text, colon_pos + 1, whitespace + "/@", wanted=False)
        if (
            colon_pos > at + 3
            and text.startswith(":", colon_pos)
            and end - colon_pos > 4
            and text.startswith("@", end)
        ):
            return colon_pos + 1, end, end + 1


def assignment(text, at):
    if (lookahead := text[at : at + 11].lower()).startswith(NAMES):
        operator_pos = _scan_while(
            text,
            _scan_while(
                text, at + len(next(filter(lookahead.startswith, NAMES))), "\"'", 1
            ),
            " ",
            4,
        )
        start = _scan_while(text, _scan_while(text, operator_pos + 1, " ", 4), "\"'", 1)
        end = _scan_while(text, start, whitespace + "\"',;", wanted=False)
        return (
            text.startswith((":", "="), operator_pos)
            and end - start >= 6
            and (start, end, end)
        )


def opaque(text, at):
    end = _scan_while(text, at, ALPHANUMERIC + "+/_-")
    return end - at >= 20 and (at, *[_scan_while(text, end, "=", 2)] * 2)


def find_reference_candidates(text):
    candidates = []
    for rule in (
        private_key,
        cloud_key,
        service_token,
        web_token,
        url_password,
        assignment,
        opaque,
    ):
        at = 0
        while at < len(text):
            start, end, at = rule(text, at) or (0, 0, at + 1)
            if start < end and not any(
                start < other_end and other_start < end
                for _, other_start, other_end in candidates
            ):
                candidates.append((rule.__name__, start, end))
    return candidates


def extract_reference_features(text, rule, start, end, dictionary):
    value, dictionary_chars, at = text[start:end], 0, 0
    while at < len(value):
        match_length = max(
            (len(word) for word in dictionary if value.lower().startswith(word, at)),
            default=0,
        )
        dictionary_chars, at = dictionary_chars + match_length, at + max(
            match_length, 1
        )
    char_classes = [
        [character in charset for charset in (ascii_lowercase, ascii_uppercase, digits)]
        for character in value
    ]
    counts = {
        "class_changes": sum(
            previous != current
            for previous, current in zip(char_classes, char_classes[1:])
        ),
        "digit_share": sum(character in digits for character in value),
        "capital_share": sum(character in ascii_uppercase for character in value),
        "variety": len(set(zip(value, value[1:]))),
        "dictionary_share": dictionary_chars,
    }
    numeric_features = {name: count / len(value) for name, count in counts.items()}
    numeric_features |= {
        "length": len(value),
        "syntax": sum(character in ".:()[]{}<>" for character in value),
    }

    def extract_words(context):
        return [
            "".join(run)
            for is_letter, run in groupby(context.lower(), ascii_lowercase.__contains__)
            if is_letter
        ]

    words_before = extract_words(text[max(start - 48, 0) : start])[-2:]
    words_after = extract_words(text[end : end + 48])[:2]
    return numeric_features, [
        f"rule:{rule}",
        *map(
            ":".join,
            [*product(["before"], words_before), *product(["after"], words_after)],
        ),
    ]
