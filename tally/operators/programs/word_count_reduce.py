"""Example reduce program: sum ``word<TAB>count`` lines grouped by word.

Input arrives sorted by word, so equal words are adjacent; a total is printed
whenever the word changes and once more at the end of the input, so the last
word is never lost.
"""

import sys


def main() -> None:
    """Read sorted word<TAB>count lines, write one total per word."""
    out = sys.stdout.buffer
    current = None
    total = 0
    for line in sys.stdin.buffer:
        line = line.rstrip(b"\n")
        if not line:
            continue
        word, _, count = line.rpartition(b"\t")
        if word != current:
            if current is not None:
                out.write(current + b"\t" + str(total).encode() + b"\n")
            current, total = word, 0
        total += int(count)
    if current is not None:
        out.write(current + b"\t" + str(total).encode() + b"\n")


if __name__ == "__main__":
    main()
