"""Personal data and secrets against plain searches of the same patterns. All identifiers are made up."""

import random
import re
import time

from eddy.llm import personal_data, secrets


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_personal(t):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
    spans += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(x) <= 255 for x in m[0].split("."))]
    spans += [(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 8 <= len(digits(m)) <= 15]


def test_fixed_forms_match_plain_search():
    rng = random.Random(1)
    parts = ["@", ".", "a", "1", "23", "255", "+", "-", " ", "4", "(", "b.c", "٣", "%", "é", "@x.y", "4111 1111 1111 1111", "+44 20 7946"]
    for _ in range(20_000):
        t = "".join(rng.choices(parts, k=25))
        assert personal_data.find_fixed(t) == plain_personal(t), repr(t)


def test_secret_forms_match_plain_search():
    rng = random.Random(2)
    parts = ["toKen", "ſecret", "secret", "Password", "api_key", "APIKEY", ":", "=", " ", '"', "'", "abc12345", "deadbeef" * 4, "AKIA", "ABCDEFGH1234", ".", "é", "0"]
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    for _ in range(20_000):
        t = "".join(rng.choices(parts, k=20))
        want = [(*m.span(), "assign") for m in re.finditer(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", t) if len(m[2]) >= 8]
        want += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        want += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        got = [s for s in secrets.find_secrets(t) if s[2] != "value"]
        assert got == sorted(want, key=lambda s: (s[0], secrets.KINDS.index(s[2]))), repr(t)


def test_guess_cost_orders_values():
    bits = secrets.guess_bits
    assert bits("") == 0
    assert max(map(bits, ["Password1", "qwertyuiop", "aaaaaaaaaaaa", "2019-12-31", "sunshine1984"])) < 25
    assert min(map(bits, ["xK9$mQ2vLp8zR", "t7Gw!pZr0Yb4n"])) > 50
    found = secrets.find_secrets("passphrase: xK9$mQ2vLp8zR, pwd: password1")
    assert [k for _, _, k in found] == ["value"]


def test_values_after_any_credential_name():
    # Made-up credentials.
    for text, value in (("password: xK9#mQ2$vLp8!w", "xK9#mQ2$vLp8!w"), ("DB_PASS=xK9#mQ2$vLp8!wZr4", "xK9#mQ2$vLp8!wZr4"),
                        ("AWS_SECRET_ACCESS_KEY=wJalr9Q/x7", "wJalr9Q/x7"), ("Authorization: Bearer eyJhbGci.Oi9", "eyJhbGci.Oi9"),
                        ("sent Bearer eyJhbGci.Oi9 along", "eyJhbGci.Oi9"), ("pwd: xK9#mQ2$", "xK9#mQ2$"), ("a=b&dbPass=xK9#mQ2$", "xK9#mQ2$")):
        assert [text[a:b] for a, b, _ in secrets.find_secrets(text)] == [value], text
    for text in ("login: successful", "auth: required, then", "bypass: xK9#mQ2$vL", "login: 2024-01-02T12:30:45Z", "Bearer certificates"):
        assert secrets.find_secrets(text) == [], text
    assert secrets._masked("password: abcdefgh12#$xyz9 end", "*") == "* end"


def test_scans_take_odd_rows(docs, no_docs, spark):
    for scan in (personal_data.find_personal_data, secrets.scan_secrets):
        rows = scan(docs).collect()
        assert len(rows) == docs.count() and all(r.spans == "" for r in rows)
        assert scan(no_docs).count() == 0
    one = spark.createDataFrame([(1, "my token = abcdefgh1234 here", 0), (2, None, 0)], "doc_id long, text string, n_assign int")
    masked = one.withColumn("text", secrets.mask_secrets(one["text"])).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["my [secret] here", None]


def test_contexts_reveal_identifiers_of_unknown_form(spark):
    rows = [(i, f"Note {chr(97 + i % 26)} the account id {f'ZX-{i:06d}' if i % 3 == 0 else f'10.0.{i % 250}.7'} was seen, and the weather is fine") for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_other} == {i for i, _ in rows if i % 3 == 0}
    text, spans = rows[0][1], next(r.spans for r in found if r.doc_id == 0)
    _, start, end = spans.split(":")
    assert text[int(start):int(end)] == "ZX-000000"


def test_contexts_reveal_short_quoted_and_letter_only_identifiers(spark):
    # Made-up accounts. Ordinary words after the same context are no identifiers.
    forms = ['"{}"', "[{}]", "={},", "'{}'", "<{}>"]
    name = lambda i: "".join("abcdefghij"[int(c)] for c in f"{i:05d}")
    texts, want = [], {}
    for i in range(300):
        known = i % 3 != 0
        value = f"10.0.{i % 250}.7" if known else name(i) if i % 2 else str(i)
        texts.append(f"Note {i} of account id {forms[i % 5].format(value)} was seen there" + " and there" * (i % 4))
        if not known:
            want[i] = value
    texts += ["the account id was lost there"] * 10
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id or 0: r.spans for r in personal_data.find_personal_data(docs).collect() if r.n_other}
    spans = {i: tuple(map(int, s.split(":")[1:])) for i, s in found.items()}
    assert spans.keys() == want.keys()
    assert all(want[i] in texts[i][a:b] for i, (a, b) in spans.items())


def test_long_texts_take_time_in_proportion():
    def seconds(scan, part, size):
        began = time.process_time()
        scan(part * (size // len(part)))
        return time.process_time() - began

    for scan, part in ((secrets.find_secrets, "token=abc;"), (secrets.find_secrets, "token = abcdefgh12\n"), (secrets.find_secrets, "token="),
                       (secrets.find_secrets, "token=aaaaaaaa"), (secrets.find_secrets, "pwd: xK9#mQ2$vL "), (secrets.find_secrets, "pwd:a"),
                       (personal_data.find_fixed, " @a.b"), (personal_data.find_fixed, "a@a.b"), (personal_data.find_fixed, "@a.b")):
        assert seconds(scan, part, 400_000) < 8, part
    began = time.process_time()
    assert secrets.find_secrets("pwd: " + "xK9#mQ2$vL" * 40_000) and not secrets.find_secrets("pwd: " + "z" * 300_000)
    assert time.process_time() - began < 8


def test_rare_contexts_count_among_many_common_ones(spark):
    # 51,000 made-up contexts with six addresses each, and one with five.
    texts = [" ".join(f"w{i} at 10.{n}.{i % 250}.1" for i in range(k, k + 1000)) for k in range(0, 51_000, 1000) for n in range(6)]
    texts += [f"the account id 10.9.9.{n} is new" for n in range(5)] + ["the account id ZX-000001 is new", "the account id ZX-000002 is new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in personal_data.discover(docs).collect()} == {len(texts) - 2, len(texts) - 1}


def test_context_filter_passes_all_given(spark):
    given = [f"context é{i}" for i in range(5000)]
    known = personal_data.context_filter(spark.createDataFrame([(c,) for c in given], "context string"))
    assert all(map(known, given)) and not known(None) and sum(known(f"other {i}") for i in range(5000)) < 100
