"""Hand-written rules for detecting licence notices, based on each licence's name and wording.

Patterns are regular expressions over normalized text: lowercase words separated by single spaces, with punctuation
removed, so "GPL-2.0+" becomes "gpl 2 0". `~` is a wildcard that matches up to three words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities in ascending order. A higher-priority match suppresses the lower-priority matches it overlaps.
MENTION, NAME, VERSIONED, STATEMENT = PRIORITIES = (1, 2, 3, 4)


class Rule(NamedTuple):
    """A licence detection rule. Texts are prefiltered on `keyword`, so every match must contain that word."""

    label: str
    priority: int
    keyword: str
    pattern: str


COMMON_PHRASES = (
    Rule("mit", NAME, "mit", "mit license"),
    Rule("apache", NAME, "apache", "apache license"),
    Rule("gpl", NAME, "general", "general public license"),
)

_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"

# Licences identified by name. Columns: label, keyword, pattern.
_NAMES = """
0bsd | 0bsd | 0bsd
0bsd | bsd | (?:zero clause bsd|bsd zero clause)
afl | academic | academic free LICENSE
agpl | affero | (?:gnu )?affero (?:general public LICENSE|gpl)
apache | apache | apache (?:software LICENSE|licence)
apsl | apple | apple public source LICENSE
artistic | artistic | (?:perl )?artistic LICENSE
beerware | beer | beer ware LICENSE
beerware | beerware | beerware
blueoak | oak | blue oak model LICENSE
bsd | bsd | bsd (?:style |like )?LICENSE
bsd-2-clause | bsd | (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: LICENSE)?
bsd-2-clause | freebsd | freebsd LICENSE
bsd-3-clause | bsd | (?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd)(?: LICENSE)?
bsd-4-clause | bsd | (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: LICENSE)?
bsl | boost | boost software LICENSE
busl | business | business source LICENSE
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | commons | creative commons (?:zero|public domain dedication)
cddl | distribution | common development and distribution LICENSE
cdla | agreement | community data LICENSE agreement
cecill | cecill | cecill(?: [bc])? (?:free software )?LICENSE
cern-ohl | cern | cern (?:open hardware LICENSE|ohl)
commons-clause | commons | commons clause
cpal | attribution | common public attribution LICENSE
cpl | common | common public LICENSE
cpol | project | code project open LICENSE
curl | curl | curl LICENSE
dl-de | datenlizenz | datenlizenz deutschland
ecl | educational | educational community LICENSE
edl | eclipse | eclipse distribution LICENSE
efl | eiffel | eiffel forum LICENSE
elastic | elastic | elastic LICENSE
epl | eclipse | eclipse public LICENSE
erlpl | erlang | erlang public LICENSE
etalab | ouverte | licence ouverte
eupl | union | european union public LICENSE
fal | art | (?:free art LICENSE|licence art libre)
fsl | functional | functional source LICENSE
ftl | freetype | freetype (?:project )?LICENSE
gemma | gemma | gemma terms of use
gfdl | documentation | (?:gnu )?free documentation LICENSE
gpl | general | general public licence
gpl | gpl | (?:gnu gpl|gpl LICENSEd?)
gpl | générale | licence publique générale(?: gnu)?
gpl | pública | licencia pública general(?: de gnu)?
hippocratic | hippocratic | hippocratic LICENSE
hpnd | historical | historical permission notice and disclaimer
icu | icu | icu LICENSE
ijg | jpeg | independent jpeg group(?: s)? LICENSE
imagemagick | imagemagick | imagemagick LICENSE
ipl | ibm | ibm public LICENSE
isc | isc | isc LICENSE
lgpl | lesser | (?:gnu )?lesser (?:general public LICENSE|gpl)
lgpl | library | (?:gnu )?library general public LICENSE
libpng | libpng | libpng LICENSE
llama | llama | llama ~community LICENSE
lpl | lucent | lucent public LICENSE
lppl | latex | latex project public LICENSE
miros | miros | miros LICENSE
mit | expat | expat LICENSE
mit | mit | (?:mit (?:licence|licensed|lizenz|style LICENSE)|licenc(?:e|ia) mit)
mit-0 | mit | mit (?:0 LICENSE|no attribution)
mpl | mozilla | mozilla public LICENSE
ms-pl | microsoft | microsoft public LICENSE
ms-rl | reciprocal | microsoft reciprocal LICENSE
mulan | mulan | mulan (?:permissive software LICENSE|psl)
nasa | nasa | nasa open source agreement
ncsa | ncsa | ncsa (?:open source )?LICENSE
npl | netscape | netscape public LICENSE
odbl | database | open database LICENSE
odc-by | commons | open data commons attribution LICENSE
ofl | font | (?:sil )?open font LICENSE
ogl | government | open government LICENSE
openldap | openldap | openldap public LICENSE
openrail | openrail | (?:creativeml |bigscience |bigcode )?openrail(?: m)?
openssl | openssl | openssl LICENSE
opl | publication | open publication LICENSE
osl | software | open software LICENSE
pddl | dedication | public domain dedication and LICENSE
php | php | php LICENSE
polyform | polyform | polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
postgresql | postgresql | postgresql LICENSE
psf | python | python software foundation LICENSE
public-domain | domain | (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain | mark | public domain mark
qpl | q | q public LICENSE
rpl | reciprocal | reciprocal public LICENSE
ruby | ruby | ruby LICENSE
sleepycat | sleepycat | sleepycat LICENSE
spl | sun | sun public LICENSE
sspl | server | server side public LICENSE
unicode | unicode | unicode (?:data files and software )?LICENSE
unlicense | unlicense | the unlicense
upl | permissive | universal permissive LICENSE
vim | vim | vim LICENSE
w3c | w3c | w3c (?:software|document) ~LICENSE
wtfpl | wtfpl | wtfpl
x11 | x11 | x11 LICENSE
zlib | zlib | zlib (?:libpng )?LICENSE
zpl | zope | zope public LICENSE
"""

# Statements that grant or restrict rights without naming a licence, or that reference one by URL.
_STATEMENTS = """
agpl | gnu | gnu org licenses agpl
apache | apache | apache org licenses
apache | compliance | you may not use this file except in compliance with the LICENSE
apache | asf | licensed to the apache software foundation asf
beerware | beer | you can buy me a beer in return
bsd | redistribution | redistribution and use in source and binary forms with or without modification
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
bsl | organization | permission is hereby granted free of charge to any person or organization
cc0 | waived | has waived all copyright and related or neighboring rights
cc0 | creativecommons | creativecommons org publicdomain zero
classpath-exception | classpath | classpath exception
epl | eclipse | eclipse org legal epl
gcc-exception | gcc | gcc runtime library exception
gfdl | invariant | with no invariant sections
gpl | gnu | gnu org (?:licenses|copyleft) gpl
isc | fee | distribute this software for any purpose with or without fee is hereby granted
json | evil | the software shall be used for good not evil
lgpl | gnu | gnu org (?:licenses|copyleft) lgpl
llvm-exception | llvm | llvm exceptions?
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
mit | opensource | opensource org licenses? mit
mpl | mozilla | mozilla org mpl
mpl | mpl | if a copy of the mpl was not distributed with this file
no-ai-training | training | (?:may|must) not be used (?:for|in) ~(?:ai|machine learning) training
non-commercial | commercial | (?:for non commercial (?:use|purposes) only|not for commercial use)
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | unauthorized | unauthorized (?:copying|reproduction|distribution) ~~is (?:strictly )?prohibited
proprietary | reproduced | no part of this \\w+ may be reproduced
proprietary | eula | subject to ~eula
unlicense | unencumbered | free and unencumbered software released into the public domain
zlib | misrepresented | the origin of this software must not be misrepresented
"""

_MENTIONS = """
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | réservés | tous droits réservés
all-rights-reserved | reservados | todos (?:los derechos|os direitos) reservados
all-rights-reserved | riservati | tutti i diritti riservati
all-rights-reserved | voorbehouden | alle rechten voorbehouden
agpl | agpl | agpl
cc | commons | creative commons
cddl | cddl | cddl
eupl | eupl | eupl
gfdl | gfdl | gfdl
gpl | gpl | gpl
lgpl | lgpl | lgpl
odbl | odbl | odbl
public-domain | domain | in the public domain
public-domain | gemeinfrei | gemeinfrei
sspl | sspl | sspl
"""

# Licences whose terms differ by version. Columns: label, keyword, full-name pattern, versions.
_VERSIONS = """
afl | academic | academic free LICENSE | 2.1 3.0
agpl | affero | (?:gnu )?affero general public LICENSE | 1.0 3.0
apache | apache | apache (?:software )?LICENSE | 1.0 1.1 2.0
artistic | artistic | artistic LICENSE | 1.0 2.0
cddl | distribution | common development and distribution LICENSE | 1.0 1.1
epl | eclipse | eclipse public LICENSE | 1.0 2.0
eupl | union | european union public LICENSE | 1.1 1.2
gfdl | documentation | (?:gnu )?free documentation LICENSE | 1.1 1.2 1.3
gpl | general | (?:gnu )?general public LICENSE | 1.0 2.0 3.0
lgpl | general | (?:gnu )?(?:lesser|library) general public LICENSE | 2.0 2.1 3.0
mpl | mozilla | mozilla public LICENSE | 1.0 1.1 2.0
ofl | font | open font LICENSE | 1.0 1.1
osl | software | open software LICENSE | 2.1 3.0
"""

# Keyword and URL pattern for each versioned licence. The pattern stops just before the version number.
_LICENSE_URLS = {
    "agpl": ("gnu", "gnu org licenses agpl"),
    "apache": ("apache", "apache org licenses license"),
    "epl": ("eclipse", "eclipse org legal epl"),
    "gfdl": ("gnu", "gnu org licenses (?:old licenses )?fdl"),
    "gpl": ("gnu", "gnu org licenses (?:old licenses )?gpl"),
    "lgpl": ("gnu", "gnu org licenses (?:old licenses )?lgpl"),
    "mpl": ("mozilla", "mozilla org (?:en us )?mpl"),
}

# Ambiguous identifiers, matched only after an SPDX tag or in a package's `license` field.
_IDENTIFIERS = """
blueoak | blueoak 1 0 0
bsl | bsl 1 0
busl | busl 1 1
cecill | cecill
ecl | ecl 2 0
elastic | elastic 2 0
hpnd | hpnd
isc | isc
lppl | lppl
mit | mit
mit-0 | mit 0
ms-pl | ms pl
ms-rl | ms rl
ncsa | ncsa
openssl | openssl
postgresql | postgresql
psf | psf
unlicense | unlicense
upl | upl 1 0
x11 | x11
zlib | zlib
zpl | zpl
"""

_CC_TERMS = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:ative)?s",
    "sa": "share ?alike",
}
_CC_VARIANTS = ("", "sa", "nd", "nc", "nc sa", "nc nd")


def _parse_rule_table(table: str) -> Iterator[list[str]]:
    return (
        line.replace("LICENSE", _LICENSE).split(" | ")
        for line in table.strip().splitlines()
    )


def _versioned_rules() -> Iterator[Rule]:
    fsf_clause = "(?:as published by the free software foundation (?:either )?)?"
    for label, keyword, name, versions in _parse_rule_table(_VERSIONS):
        for version in versions.split():
            major, minor = version.split(".")
            version_pattern = (
                f"{major}(?: 0|(?! [1-9] ))" if minor == "0" else f"{major} {minor}"
            )
            yield Rule(
                f"{label}-{version}",
                VERSIONED,
                keyword,
                f"{name} {fsf_clause}{_VERSION}{version_pattern}",
            )
            yield Rule(
                f"{label}-{version}",
                VERSIONED,
                label,
                f"{label} {_VERSION}{version_pattern}",
            )
            if "gpl" in label:
                yield Rule(
                    f"{label}-{version}",
                    VERSIONED,
                    f"{label}v{major}",
                    f"{label}v{version_pattern}",
                )
            if label in _LICENSE_URLS:
                host, url_pattern = _LICENSE_URLS[label]
                yield Rule(
                    f"{label}-{version}",
                    STATEMENT,
                    host,
                    f"{url_pattern} {version_pattern}",
                )


def _creative_commons_rules() -> Iterator[Rule]:
    """Yield abbreviation, URL and name rules for the six CC licences. The longest match suppresses its prefixes."""
    for variant in _CC_VARIANTS:
        label = "-".join(["cc", "by", *variant.split()])
        abbreviation = f"by {variant}".strip()
        full_name = " ".join(
            ["attribution", *(_CC_TERMS[term] for term in variant.split())]
        )
        yield Rule(label, VERSIONED, "cc", f"cc {abbreviation}")
        yield Rule(
            label,
            VERSIONED,
            "creativecommons",
            f"creativecommons org licenses {abbreviation}",
        )
        yield Rule(label, VERSIONED, "commons", f"creative commons {full_name}")


def _identifier_rules() -> Iterator[Rule]:
    """Yield rules for ambiguous identifiers. An identifier followed by "license" is left to the name rules."""
    for label, identifier in _parse_rule_table(_IDENTIFIERS):
        yield Rule(
            label,
            NAME,
            identifier.split()[0],
            f"license (?:identifier )?{identifier}(?! license )",
        )


RULES = (
    *COMMON_PHRASES,
    *(Rule(label, STATEMENT, *rest) for label, *rest in _parse_rule_table(_STATEMENTS)),
    *_versioned_rules(),
    *_creative_commons_rules(),
    *(Rule(label, NAME, *rest) for label, *rest in _parse_rule_table(_NAMES)),
    *_identifier_rules(),
    *(Rule(label, MENTION, *rest) for label, *rest in _parse_rule_table(_MENTIONS)),
)
