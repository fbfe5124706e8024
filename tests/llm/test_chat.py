"""Chat formatting: all turns below are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from citeaudit.llm import chat


def test_escaping_is_reversible(spark):
    rng = random.Random(3)
    bits = ["\\", "<", "|", "<|", "</s>", "[INST]", "[/INST]", "<s>", "<<SYS>>", "<</SYS>>", "turn|>", "[", "/", "s>", "é", "\n", "INST]"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 9))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for t, e, back in df.select("t", "e", chat.unescape(F.col("e"))).collect():
        assert back == t and not any(c in e for c in chat.CONTROLS)


def test_parts_become_placeholders_in_order(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", [("text", "see <|image|>", None, 0), ("image", None, "a.png", 256), ("text", "and", None, 0), ("audio", None, "b.wav", 50)]),
        (1, 1, "assistant", [("text", "fine", None, 0), ("document", None, "c.pdf", None)]),
        (2, 0, None, None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    one, two = chat.format_conversations(turns).orderBy("conv_id").collect()
    assert one.formatted == "<|turn|>user<|content|>see <\\|image|><|image|>and<|audio|><|end|>\n<|turn|>assistant<|content|>fine<|document|><|end|>\n"
    assert [a.ref for a in one.attachments] == ["a.png", "b.wav", "c.pdf"] and one.media_tokens == 306
    (span,) = one.loss
    assert one.formatted[span.start:span.start + span.length] == "fine<|document|>"
    assert two.formatted == "<|turn|><|content|><|end|>\n" and two.attachments == [] and two.loss == []


def test_digests_match_a_plain_reading(spark):
    rows = [(1, 1, "assistant", "né <|end|>\n"), (1, 0, "user", None), (2, 0, "assistant", ""), (2, 0, "assistant", ""),
            (3, None, None, "x\\"), (None, 0, "user", "lost"), (4, 0, "assistant", "long " * 50_000), (4, 1, "assistant", "<|turn|>")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, t string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    assert len(got) == 5
    for conv in {r[0] for r in rows}:
        own = sorted((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        learned = "".join(t for _, role, t in own if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    assert chat.conversation_digests(df.limit(0)).count() == 0
