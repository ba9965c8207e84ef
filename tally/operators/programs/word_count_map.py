"""Example map program: print ``word<TAB>1`` for every word of every stdin line.

Words are separated by runs of ASCII whitespace (space, tab, LF, VT, FF, CR);
leading and trailing whitespace is ignored.  Works on bytes, so any UTF-8
text passes through unchanged.
"""

import sys


def main() -> None:
    """Read stdin, write word<TAB>1 lines to stdout."""
    out = sys.stdout.buffer
    for line in sys.stdin.buffer:
        for word in line.split():
            out.write(word + b"\t1\n")


if __name__ == "__main__":
    main()
