"""Synthetic credentials in well-known formats, for training a secret scanner. None are real."""

import random
import re
import string

_ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "capital": string.digits + string.ascii_uppercase,
    "alnum": string.digits + string.ascii_letters,
    "url": string.digits + string.ascii_letters + "-_",
    "base64": string.digits + string.ascii_letters + "+/",
}

# Formats as documented by their issuers. {alphabet:n} and {alphabet:n-m} are placeholders for
# random strings of length n, or of length n to m.
FORMATS = {
    "aws_key_id": ("AKIA{capital:16}", "ASIA{capital:16}"),
    "aws_secret_key": ("{base64:40}",),
    "github_token": (
        "ghp_{alnum:36}",
        "gho_{alnum:36}",
        "ghs_{alnum:36}",
        "ghu_{alnum:36}",
    ),
    "github_fine_grained_token": ("github_pat_{alnum:22}_{alnum:59}",),
    "gitlab_token": ("glpat-{url:20}",),
    "google_api_key": ("AIza{url:35}",),
    "huggingface_token": ("hf_{alnum:34}",),
    "json_web_token": ("eyJ{url:17-40}.eyJ{url:10-200}.{url:43}",),
    "npm_token": ("npm_{alnum:36}",),
    "prefixed_api_key": ("sk-{alnum:32-48}",),
    "sendgrid_key": ("SG.{url:22}.{url:43}",),
    "slack_token": (
        "xoxb-{digit:10-13}-{digit:10-13}-{alnum:24}",
        "xoxp-{digit:10-13}-{digit:10-13}-{alnum:24}",
    ),
    "stripe_key": (
        "sk_live_{alnum:24-99}",
        "sk_test_{alnum:24-99}",
        "rk_live_{alnum:24-99}",
    ),
    "upper_hex_key": ("{HEX:32}", "{HEX:40}", "{HEX:64}"),
}


def generate_fake_credentials(n_per_format: int, seed: int = 0) -> dict[str, list[str]]:
    """Generate ``n_per_format`` fake credentials per format, oversampling min and max lengths."""
    rng = random.Random(seed)

    def fill_placeholder(match: re.Match) -> str:
        min_length = int(match[2])
        max_length = int(match[3] or match[2])
        length = rng.choice(
            [min_length, max_length, rng.randint(min_length, max_length)]
        )
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    pattern = re.compile(r"\{(\w+):(\d+)(?:-(\d+))?\}")
    return {
        name: [
            pattern.sub(fill_placeholder, rng.choice(templates))
            for _ in range(n_per_format)
        ]
        for name, templates in FORMATS.items()
    }
