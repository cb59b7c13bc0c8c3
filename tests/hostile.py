"""Generate small random tables with ties, nulls, hot keys, duplicates, late-arriving rows and corrupt content.

All data is synthetic, including the credentials in URLs and the corrupted text.
"""

import gzip
import json
import random
import zlib
from datetime import date, timedelta
from decimal import Decimal

from tests.support import Tables, at

LARGE_INT = 2**62
NUM_BATCHES = 3

NAMES = [
    "蔺槐渚",
    "蔺槐渚",
    " 蔺槐渚",
    "张%",
    "张_三",
    "李雷",
    " 张四",
    "",
    "Ann",
    "ann",
    "é",
    "e\u0301",
    "😀",
    "\uff5e",
    "a'b\"c <&>",
]
NAMES += ["x" * 255, "𠮷" * 256, "tab\tcr\r\nnul\0 _x0041_ ", "Straße"]
PRODUCTS = [
    "跑鞋",
    "跑鞋",
    " 跑鞋 ",
    "鞋-带",
    "Hat",
    "hat",
    "",
    "长" * 65,
    "鞋" * 256,
    "\u00a0Hat",
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0.00",
        "0.05",
        "-0.05",
        "1.25",
        "-1234.45",
        "999.99",
        "1000.00",
        "99999999.99",
    )
]
PATHS = [
    "/static/a.js",
    "static//a.js",
    "/static/x/../a.js",
    "/static/b.css",
    "/static/./c.JS",
    "/static",
    "/",
    "..",
    "/a/",
]
PATHS += [
    "/home/.hidden",
    "/home/_b/说明.TXT",
    "/home/a b/..c.md",
    "/home/p.PNG",
    "../../up.txt",
    "/home/" + "长" * 90 + ".txt",
]
CONTENTS = [
    None,
    b"",
    b"foo foo",
    b"\xef\xbb\xbf\xef\xbb\xbfFoo\r\n",
    "汉foo字".encode("gbk"),
    "😀 foo".encode(),
    b"\xff\xfe\0foo",
]
CONTENTS += ["汉字 ".encode(), bytes(range(256))]
VERSIONS = [
    "0.0.1",
    "0.1.0",
    "0.1.5",
    "0.2.0",
    "1.0.0",
    "1.0.0-beta.2",
    "1.0.0-beta.10",
    "1.9.0",
    "1.10.0",
    "2.0.0-beta.0",
]
VERSIONS += ["2.0.0", "99999999999999999999.0.0"]


class _AdversarialDataGenerator(random.Random):
    def __init__(self, tables: Tables, seed: int):
        super().__init__(seed)
        self.tables = tables

    def pick(self, *options):
        return self.choice(options)

    def hot(self, options):
        """Return a skewed random choice, selecting the first option more than a third of the time."""
        return options[0] if self.random() < 0.34 else self.choice(options)

    def add_log(self, name: str, rows: list, repeats: bool = True) -> None:
        """Write a log across several files, with some late-arriving rows and, if `repeats` is set, duplicates."""
        batches = [[] for _ in range(NUM_BATCHES)]
        for index, row in enumerate(rows):
            batch_index = index * NUM_BATCHES // len(rows)
            batches[
                (
                    batch_index
                    if self.random() < 0.8
                    else self.randrange(batch_index, NUM_BATCHES)
                )
            ].append(row)
            if repeats and self.random() < 0.15:
                batches[self.randrange(batch_index, NUM_BATCHES)].append(row)
        for batch in batches:
            self.shuffle(batch)
            self.tables.add(name, batch)

    def clock(self, count: int, steps: list[float]):
        """Yield (id, timestamp) pairs with increasing, non-consecutive ids and mostly increasing timestamps."""
        seconds = 0.0
        for index in range(count):
            seconds += self.choice(steps)
            yield LARGE_INT + 3 * index, at(seconds)

    def day(self) -> date:
        return date(2022, 1, 3) - timedelta(
            self.hot([0, -1, -28, 2, 3, 29, 30, 31, 61, 62, -40, 400])
        )

    def shop(self) -> None:
        customers = [LARGE_INT, *range(1, 40)]
        orders = [LARGE_INT, *range(1, 300)]
        self.tables.add(
            "shop_customers", [(key, self.choice(NAMES)) for key in customers[:-4]]
        )
        self.tables.add(
            "shop_orders",
            [
                (key, self.hot(customers[::2]), self.day(), self.choice(AMOUNTS))
                for key in orders[:-20]
            ],
        )
        quantities = [1, 1, 0, -1, 2, 7, -(2**31), 2**31 - 1]
        order_items = [
            (
                self.hot(orders[::2]),
                self.hot(PRODUCTS),
                self.choice(quantities),
                self.hot(AMOUNTS),
            )
            for _ in range(500)
        ]
        self.tables.add(
            "shop_order_items", [(key, *item) for key, item in enumerate(order_items)]
        )
        ops = (
            ["save_order"] * 8
            + ["save_customer"] * 6
            + ["delete_customer", "delete_order", "renumber_customer", "other"]
        )
        changes = [
            (
                *id_and_ts,
                self.choice(ops),
                self.hot([None, *customers]),
                self.hot([None, *orders[-40:]]),
                self.pick(None, 2, *range(100, 130)),
                self.pick(None, *NAMES),
                self.pick(None, self.day(), date(2022, 3, 13), date(2022, 3, 14)),
                self.pick(None, *AMOUNTS),
            )
            for id_and_ts in self.clock(300, [0, 0.999999, 60])
        ]
        self.add_log("shop_changes", changes)

    def json_value(self, depth: int = 0):
        if depth < 3 and self.random() < 0.25:
            members = [self.json_value(depth + 1) for _ in range(self.randrange(3))]
            return self.pick(members, dict(zip(["name", "a.b"], members)))
        return self.pick(
            None,
            True,
            19,
            20,
            20.0,
            20.5,
            21,
            2**31,
            10**25,
            1e30,
            "20",
            "",
            "kites",
            "dong7",
            "dong８",
            "蔺槐渚",
        )

    def documents(self) -> None:
        def sample_fields(*names):
            return {name: self.json_value() for name in names if self.random() < 0.7}

        texts = [
            None,
            "",
            "null",
            "[{}]",
            "{}",
            '{"age":21',
            '{"age":21} x',
            '{"age":21}}',
            '{"age":21},{}',
            '{"age":NaN}',
        ]
        texts += [
            '{"age":25,"age":20,"n":{"a":1,"a":"x"}}',
            ' {"\\u0061ge" : 2.1e1}\n',
            "{'age':21}",
            '{"age":21}]',
            '{"age":021}',
        ]
        for _ in range(200):
            doc = sample_fields("name", "Name", "age", "phone", "hobbies", "subject")
            if self.random() < 0.3:
                doc["students"] = [
                    self.pick(
                        sample_fields("id", "name", "sex", "age"), self.json_value()
                    )
                    for _ in range(self.randrange(5))
                ]
            texts.append(json.dumps(doc, ensure_ascii=self.pick(True, False)))
        self.tables.add(
            "person_docs", [(LARGE_INT + key, text) for key, text in enumerate(texts)]
        )

    def commands(self) -> None:
        keys = [
            "board:go:w1",
            "board:go:w2",
            "board:go:w😀",
            "board:go",
            "cache:a/b",
            "cache:",
            "p:b",
            "s\n:b",
            "solo",
            "",
            ":",
        ]
        ops = (
            ["SET"] * 6
            + ["ZINCRBY"] * 8
            + ["ZADD", "HSET", "RENAME", "RENAMENX", "GET"] * 3
        )
        ops += [
            "DEL",
            "ZREM",
            "MOVE",
            "set",
            "EXISTS",
            "PERSIST",
            "EXPIRE",
            "PEXPIRE",
            "EXPIREAT",
            "PEXPIREAT",
        ]
        rows = [
            (
                *id_and_ts,
                self.hot([0, 0, 1]),
                self.choice(ops),
                self.pick(self.hot(keys), f"k{self.randrange(200)}"),
                self.hot(["ann", "Ann", "", "😀", "\uff5e", None, *"abcdefghijkl"]),
                self.pick(None, "", "v", "值"),
                self.pick(
                    None, float("nan"), float("-inf"), 0.0, -2.5, 10.0, 10.0, 100.0, 0.5
                ),
                self.pick(
                    None, -1, 0, 1, 1, 16, 500, 1500, 1_647_135_600, 1_647_135_600_500
                ),
                self.pick(
                    None,
                    self.hot(keys),
                    f"k{self.randrange(400)}",
                    f"k{self.randrange(400)}",
                ),
            )
            for id_and_ts in self.clock(1500, [0, 0, 0.0005, 0.5, 1])
        ]
        self.add_log("kv_commands", rows)

    def headers(self):
        pairs = [None, {"name": None, "value": "1"}, {"name": "a", "value": None}]
        pairs += [{"name": name, "value": value} for name in "aAb" for value in "12"]
        return self.pick(
            None, self.sample(pairs, self.randrange(3)), self.sample(pairs, 5)
        )

    def dotted(self, words: list[str]) -> str:
        return ".".join(self.choices(words, k=self.randrange(4)))

    def messages(self) -> None:
        words = ["a", "a", "b", "", "*", "#", "a*", "c++", "\\E(", "岚\n"]
        exchange_types = ["topic", "direct", "fanout", "headers", "other"]
        queues = ["q", "Q", "", "a/b=c", "007", "队列", "r", "s"]
        bindings = [
            (
                key,
                exchange_type := self.hot(exchange_types),
                self.hot([exchange_type, *exchange_types]),
                self.choice(queues),
                self.pick(None, *[self.dotted(words + ["#", "*"])] * 9),
                self.headers(),
            )
            for key in range(50)
        ]
        self.tables.add(
            "mq_bindings",
            [
                binding
                for binding in bindings
                if binding[2] != "fanout" or binding[1] == "fanout"
            ],
        )
        rows = [
            (
                *id_and_ts,
                self.hot([*exchange_types, "", "", "unbound"]),
                self.dotted(words),
                self.headers(),
                self.choice(CONTENTS[1:]),
            )
            for id_and_ts in self.clock(300, [0, 3000])
        ]
        self.add_log("mq_messages", rows)

    def registry(self) -> None:
        instance_keys = [
            "/services/a/1",
            "/services/a/2",
            "/services/a/é",
            "/services/a/Z",
            "/services/ab/1",
        ]
        other_keys = [
            "/services/a",
            "/services/a",
            "/services/ab",
            "/services/a/",
            "/services//1",
            "/services/a/1/x",
        ]
        values = [
            None,
            "",
            "{",
            '{"host":"h","port":80}',
            '{"host":1,"port":"80"}',
            '{"host":"g","port":2147483648}',
            "[1]",
        ]
        rows = []
        for id_and_ts in self.clock(700, [0, 0, 0, 1, 2, 5, 10, -1, 0.5]):
            op = self.pick(
                "keepalive",
                "keepalive",
                "keepalive",
                "put",
                "put",
                "delete",
                "discover",
                "discover",
            )
            keys = (
                other_keys
                if op == "discover"
                else self.pick(
                    *[instance_keys] * 6,
                    other_keys,
                    ["/config/a", "/config/", "/config/b", "/configs"],
                )
            )
            rows.append((*id_and_ts, op, self.hot(keys), self.choice(values)))
        self.add_log("registry_events", rows)

    def damaged(self, content: bytes) -> bytes:
        return self.pick(
            *[content] * 6, content[:-3], content + b"\0", content * 2, b""
        )

    def posted_body(self) -> dict:
        text = self.pick(
            '{"nick":"岚"}',
            '{"nick":1,"nick":"b"}',
            '{"nick":[]}',
            "null",
            "7 8",
            "",
            "n%69ck=a+%E5%B2%9A%zz&nick=2",
            "nick",
            "é",
        )
        encoders = {
            None: bytes,
            "Identity": bytes,
            "GZIP": gzip.compress,
            "deflate": zlib.compress,
            "br": bytes,
        }
        encoding = self.choice(list(encoders))
        media_type = self.pick(
            "application/json",
            " Application/JSON ",
            "text/plain",
            "application/x-www-form-urlencoded",
            "image/png",
        )
        charset = self.pick(
            "",
            "",
            ";charset=GBK",
            '; x="a;charset=no"; Charset="utf8"',
            "; charset=latin1",
        )
        return {
            "content_type": self.pick(None, *[media_type + charset] * 9),
            "content_encoding": encoding,
            "body": self.damaged(
                encoders[encoding](text.encode(self.pick("utf-8", "utf-8", "gbk")))
            ),
        }

    def uploaded_form(self) -> dict:
        dispositions = [
            'name="logo"; filename="岚;name=x.png"',
            'filename="a.txt"; name=logo',
            'name="logo"',
            'name="x"; filename="logo"',
        ]
        body = b""
        for _ in range(self.randrange(4)):
            header = self.pick("Content-Disposition", "content-disposition")
            header += f": form-data; {self.choice(dispositions)}\r\n"
            header += self.pick("", "CONTENT-TYPE: image/png\r\n")
            body += (
                b"--b+(1)\r\n"
                + header.encode()
                + b"\r\n"
                + self.pick(*CONTENTS[1:], b"\r\n\r\n--b\r\n")
                + b"\r\n"
            )
        content_type = self.pick(
            *['multipart/form-data; boundary="b+(1)"'] * 8, "multipart/form-data", None
        )
        return {
            "content_type": content_type,
            "body": self.pick(*[body + b"--b+(1)--\r\n"] * 6, body, None),
        }

    def requests(self) -> None:
        urls = [
            "/",
            "/login",
            "/login",
            "/logout",
            "/upload",
            "/api/profile",
            "/api/profile",
            "/login?x",
            "/health?a",
            "/docu.JS",
            "/doc",
        ]
        urls += [
            "/api/analysis/a.css",
            "/a.HTM?x.js",
            "/a.b",
            "*",
            "/static/",
            "/static/a.js",
            "/static??b.css,a.js,x/../a.js",
        ]
        urls += [
            "/static/??b.css,a.js,a.js??z",
            "/static/??a.js,gone.js",
            "/static/c.JS,static/a.js",
            "/s?page=10&&=&a&a=b=c&%zz=%",
        ]
        urls += [
            "/s?extra=a-1|b%252D-x-y||c&q=%E5%B2+%ED%A0%80%FF~!*'()%2B岚?",
            "/s?page=1",
        ]
        referers = [
            None,
            "",
            "HTTP://U:p@x@Shop.Example:8080",
            "https://[::1]:80/a?#",
            "//h:/p",
            "mailto:a@b",
            "/a b?c#d\n",
            "?",
            "file:///x",
        ]
        rows = []
        for request_id, ts in self.clock(900, [0, 0, 0.0004, 30, 30, 300, 900, -30]):
            url = self.pick(self.choice(urls), self.choice(urls[:7]))
            row = {
                "request_id": request_id,
                "ts": ts,
                "client_id": self.hot(["hot", "Hot", "", None, *map(str, range(12))]),
                "remote_addr": self.pick(
                    "10.0.0.1", "::ffff:1", "host", "", None, "1.2."
                ),
                "remote_user": self.pick(None, "", "a", "😀 b"),
                "http_method": self.pick("POST", "POST", "GET"),
                "url": url,
                "http_version": self.pick("1.1", ""),
                "status": self.pick(None, 0, 200, 200, 304, 404, 500),
                "bytes_sent": self.pick(None, 0, 1000, self.randrange(20_000)),
                "referer": self.choice(referers),
                "user_agent": self.pick(None, 'a "b" \\ c\r\n\x1f\x7f$1', "-"),
                "version_tag": self.pick(*[None] * 30, "v1", "v2", "V2", "none"),
                "ret_code": self.pick(0, 0, None, None, 1),
            }
            rows.append(
                row
                | (
                    self.uploaded_form()
                    if url == "/upload"
                    else self.posted_body() if url == "/api/profile" else {}
                )
            )
        self.add_log("http_requests", rows)

    def access_log(self) -> bytes:
        def make_line() -> str:
            timestamp = self.hot(
                [
                    "13/Mar/2022:02:30:59 -0330",
                    "01/Jan/2022:00:00:00 +2359",
                    "29/Feb/2022:00:00:00 +0000",
                    "01/jan/2022:00:00:00 +0000",
                    "01/Jan/2022:00:00:60 +0000",
                ]
            )
            suffix = self.hot(
                [
                    '200 0 "" "a \\"b\\" \\\\"',
                    '- - "-" "\\-"',
                    '200 1234567890123456789 "-" "-"',
                    '20 1 "-" "-"',
                    '200 1 "-" "a"b"',
                ]
            )
            return self.pick(
                *[
                    f'10.0.0.1 - {self.pick("-", "岚")} [{timestamp}] "GET /a"b$1 HTTP/1.1" {suffix}'
                ]
                * 6,
                "",
                " ",
            )

        return "".join(
            make_line() + self.pick("\n", "\r\n", "\n", "\r") for _ in range(12)
        ).encode()

    def version_range(self) -> object:
        def make_spec() -> str:
            return self.pick("", "<", "<=", ">", ">=", "~", "^") + self.choice(VERSIONS)

        edge_case = self.pick(
            "latest", "beta", "*", "", "=1.0.0", "1.0", f"{make_spec()} ||", 1
        )
        return self.pick(
            make_spec(),
            make_spec(),
            f"{make_spec()}  {make_spec()}",
            f"{make_spec()}|| {make_spec()}",
            edge_case,
        )

    def files(self) -> None:
        packages = ["core", "Core", *"abcdefghijklmnopqrstuvwxyz"]
        rows = []
        for id_and_ts in self.clock(360, [0, 1, -1]):
            manifest = {
                "name": self.pick(None, *[self.hot(packages[:-2])] * 19),
                "version": self.pick("01.0.0", 1, *VERSIONS),
                "dependencies": self.pick(
                    [],
                    *[
                        {
                            self.hot(packages): self.version_range()
                            for _ in range(self.randrange(3))
                        }
                    ]
                    * 9,
                ),
            }
            options = [
                *[(self.hot(PATHS), self.choice(CONTENTS))] * 8,
                *[
                    (
                        "/packages/p/package.json",
                        self.damaged(json.dumps(manifest).encode()),
                    )
                ]
                * 8,
                (
                    self.pick("/logs/a.log", "/logs/a.LOG"),
                    self.pick(self.access_log(), self.access_log(), b"\xff\n"),
                ),
                (
                    self.pick("/logs/a.log.gz", "/home/a.GZ"),
                    self.damaged(gzip.compress(self.access_log())),
                ),
            ]
            path, content = self.choice(options)
            rows.append(
                (
                    *id_and_ts,
                    path,
                    self.pick(None, "UTF8", "utf-8", "GBK", "big5", ""),
                    content,
                )
            )
        self.add_log("stored_files", rows, repeats=False)

    def page(self, urls: list[str]) -> str:
        def make_link() -> str:
            href = self.pick(
                "",
                'href=""',
                'HREF="../t/1#top"',
                "href=t/2",
                'href="?q=a&amp;page=1"',
                f'href="{self.hot(urls)}"',
            )
            return f"<a class='{self.pick('topic_title', 'x topic_title', 'Topic_title')}' title=' &lt;岚' {href}>t</a>"

        def make_job_card() -> str:
            fields = "".join(
                f'<span class="{name}"> a<b>&amp;</b></span>'
                for name in ("job-name", "salary")
                if self.random() < 0.7
            )
            return f'<li class="job-card-wrapper">{self.pick(make_link(), "")}{fields}'

        fragments = [
            f'<div id="topic_list"><p>{make_link()}<p>{make_link()}</div>{make_link()}',
            f"<div id=topic&#95;list>{make_link()}</div>",
            f"<!-- {make_link()} --><script>'<div id=topic_list>{make_link()}'</script></span>",
            '<h1 class="topic_full_title">&nbsp; A<br>b\u3000</h1><div class="reply_content"><p> first </div>',
            f'<ul class="job-list-box">{make_job_card()}{make_job_card()}</ul>',
            f'<div class="options-pages"><a>1</a><a>{self.pick(" 3 pages", "2", "...", "0")}</a><a>&gt;</a></div>',
        ]
        return "".join(self.choices(fragments, k=self.randrange(16)))

    def pages(self) -> None:
        urls = [
            "https://f.example/t/1",
            "https://f.example/",
            "https://f.example",
            *(f"https://f.example/t/{n}" for n in range(2, 12)),
        ]
        urls += [
            f"https://f.example/?q={word}{page}"
            for word in "abcdef"
            for page in ("", "&page=1", "&page=02", "&page=3")
        ]
        rows = [
            (
                *id_and_ts,
                self.hot(urls),
                self.pick(*[200] * 6, 503, None),
                self.pick(None, *[self.page(urls)] * 9),
            )
            for id_and_ts in self.clock(180, [1])
        ]
        self.add_log("crawled_pages", rows, repeats=False)

    def others(self) -> None:
        self.tables.add("nation", [(0, "A"), (1, None), (2, "C")])
        self.tables.add(
            "supplier",
            [
                (key, self.pick(None, "s"), self.pick(0, 0, 1, 9, None))
                for key in range(20)
            ],
        )
        self.tables.add("part", [(1, "bolt"), (2, None)])
        self.tables.add("orders", [(1, "HIGH"), (2, None)])
        self.tables.add(
            "lineitem",
            [(self.pick(1, 2, 3), self.pick(1, 2, 3, None)) for _ in range(40)],
        )
        values = [
            None,
            float("nan"),
            float("inf"),
            0.0,
            -0.0,
            -100.0,
            100.0,
            50.0,
            50.0,
            1e6,
            1e300,
            1e-310,
        ]
        self.tables.add(
            "events", [(key // 2, value) for key, value in enumerate(values)]
        )
        texts = [
            '\ufeffmarked\r\n\r\n a \n"q",\\\u2028x',
            None,
            "",
            "same\rsame",
            "\0\t",
        ]
        self.tables.add("documents", list(enumerate(texts)))
        self.tables.add("conversations", [(1, text) for text in texts * 2])


def add_adversarial_tables(tables: Tables, seed: int) -> None:
    generator = _AdversarialDataGenerator(tables, seed)
    generator.shop()
    generator.documents()
    generator.commands()
    generator.messages()
    generator.registry()
    generator.requests()
    generator.files()
    generator.pages()
    generator.others()
