"""Incremental UTF-8 decoding for token streams, where a token may end in the middle of a character."""

_BOUNDARY = 0

# State machine for well-formed UTF-8 (RFC 3629), as state: (min byte, max byte, next state). States 1 to 3 expect that
# many continuation bytes; 4 to 7 restrict the second byte to exclude overlong forms, surrogates and values > U+10FFFF.
_TRANSITION_RULES = {
    _BOUNDARY: [
        (0x00, 0x7F, _BOUNDARY),
        (0xC2, 0xDF, 1),
        (0xE0, 0xE0, 4),
        (0xE1, 0xEC, 2),
        (0xED, 0xED, 5),
        (0xEE, 0xEF, 2),
        (0xF0, 0xF0, 6),
        (0xF1, 0xF3, 3),
        (0xF4, 0xF4, 7),
    ],
    1: [(0x80, 0xBF, _BOUNDARY)],
    2: [(0x80, 0xBF, 1)],
    3: [(0x80, 0xBF, 2)],
    4: [(0xA0, 0xBF, 1)],
    5: [(0x80, 0x9F, 1)],
    6: [(0x90, 0xBF, 2)],
    7: [(0x80, 0x8F, 2)],
}
_TRANSITIONS = {
    (state, byte): next_state
    for state, rules in _TRANSITION_RULES.items()
    for min_byte, max_byte, next_state in rules
    for byte in range(min_byte, max_byte + 1)
}
_MAX_INCOMPLETE_BYTES = 3


class Utf8StreamDecoder:
    """Incremental decoder that emits each character once its last byte arrives. Malformed bytes become U+FFFD."""

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any incomplete trailing sequence.

        A byte with no valid transition starts a new character, so the state depends only on the last three bytes.
        """
        data = self._unfinished + data
        state, n_pending = _BOUNDARY, 0
        for byte in data[-_MAX_INCOMPLETE_BYTES:]:
            if (state, byte) not in _TRANSITIONS:
                state, n_pending = _BOUNDARY, 0
            state = _TRANSITIONS.get((state, byte), _BOUNDARY)
            n_pending = 0 if state == _BOUNDARY else n_pending + 1
        complete, self._unfinished = (
            data[: len(data) - n_pending],
            data[len(data) - n_pending :],
        )
        return complete.decode(errors="replace")

    def close(self) -> str:
        """Flush the decoder. Return U+FFFD if the stream ended mid-character, otherwise an empty string."""
        pending, self._unfinished = self._unfinished, b""
        return "�" if pending else ""
