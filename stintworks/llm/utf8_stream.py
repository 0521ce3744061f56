"""Incrementally decode UTF-8 from arbitrary chunks, such as the bytes of a few tokens at a time."""

# The state at a character boundary. Other states are (bytes remaining, min next byte, max next byte).
_BOUNDARY_STATE = (0, 0, -1)
# Lead bytes whose second byte has a restricted range, per table 3-7 of the Unicode Standard.
_SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}
_CONTINUATION_RANGE = (0x80, 0xBF)


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, and U+FFFD as soon as a sequence is invalid.

    The output matches decoding all the bytes at once, regardless of chunk boundaries.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete sequence."""
        data = self._held + chunk
        state, num_pending = _BOUNDARY_STATE, 0
        # UTF-8 is self-synchronizing, so the last three bytes determine the final state.
        for byte in data[-3:]:
            remaining, min_byte, max_byte = state
            if min_byte <= byte <= max_byte:
                state = (
                    (remaining - 1, *_CONTINUATION_RANGE)
                    if remaining > 1
                    else _BOUNDARY_STATE
                )
            else:
                state = _state_after_lead_byte(byte)
                num_pending = 0
            num_pending = 0 if state == _BOUNDARY_STATE else num_pending + 1
        num_complete = len(data) - num_pending
        self._held = data[num_complete:]
        return data[:num_complete].decode(errors="replace")

    def finish(self) -> str:
        """Return U+FFFD if the stream ended mid-character, and reset the decoder for reuse."""
        buffered, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if buffered else ""


def _state_after_lead_byte(byte: int) -> tuple[int, int, int]:
    if not 0xC2 <= byte <= 0xF4:
        return _BOUNDARY_STATE
    return (
        1 + (byte >= 0xE0) + (byte >= 0xF0),
        *_SECOND_BYTE_RANGES.get(byte, _CONTINUATION_RANGE),
    )
