"""Detection rules for licenses and rights statements.

Patterns match whole words in normalized text: A-Z is lowercased, and each run of non-alphanumeric ASCII characters
becomes a single space, so "GPL-2.0+" becomes ``gpl 2 0``. Each entry is (label, keywords, pattern), and every match
must contain at least one of the keywords. Phrases come from the public license texts and their standard notices.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. ``priority`` (1-100) doubles as percent confidence; ``pinned`` rules are never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    pinned: bool = False


LICENSE_WORD = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)"
FSF = "as published by the free software foundation (?:either )?"
CC = "(?:creative commons |cc )"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
SPDX = "spdx license identifier"

_CORE_PHRASES = (
    ("mit", "license", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
)

_IDENTIFIERS = (
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("apache-2", "spdx", f"{SPDX} apache 2 0"),
    ("gpl-2-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-2", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-3-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("gpl-3", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "spdx", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "spdx", f"{SPDX} agpl 3 0(?: only| or later)?"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("mpl-2", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-2", "spdx", f"{SPDX} epl 2 0"),
    ("boost-1", "spdx", f"{SPDX} bsl 1 0"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
)

_CLAUSES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "boost-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of(?: [^ ]+){1,16} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        f"no express or implied {LICENSE_WORD}s to any party s patent rights are granted",
    ),
    (
        "apache-2",
        "asf",
        f"licensed to the apache software foundation asf under one or more contributor {LICENSE_WORD}",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache (?:group|software foundation)",
    ),
    (
        "gpl-2-or-later",
        "foundation",
        f"gnu general public {LICENSE_WORD} {FSF}version 2 (?:of the {LICENSE_WORD} )?{OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        "foundation",
        f"gnu general public {LICENSE_WORD} {FSF}version 3 (?:of the {LICENSE_WORD} )?{OR_LATER}",
    ),
    ("gpl-2", "foundation", f"gnu general public {LICENSE_WORD} {FSF}version 2"),
    ("gpl-3", "foundation", f"gnu general public {LICENSE_WORD} {FSF}version 3"),
    ("lgpl-2", "library", f"gnu library general public {LICENSE_WORD} {FSF}version 2"),
    (
        "lgpl-2.1",
        "lesser",
        f"gnu lesser general public {LICENSE_WORD} {FSF}version 2 1",
    ),
    ("lgpl-3", "lesser", f"gnu lesser general public {LICENSE_WORD} {FSF}version 3"),
    ("agpl-3", "affero", f"gnu affero general public {LICENSE_WORD} {FSF}version 3"),
    (
        "gpl-3",
        "copyleft",
        f"gnu general public {LICENSE_WORD} is a free copyleft {LICENSE_WORD} for software",
    ),
    (
        "agpl-3",
        "cooperation",
        "cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception",
        "modules",
        "permission to link this library with independent modules",
    ),
    (
        "mpl-2",
        "mozilla",
        f"source code form is subject to the terms of the mozilla public {LICENSE_WORD} v 2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"contents of this file are subject to the mozilla public {LICENSE_WORD} version 1 1",
    ),
    (
        "cddl",
        "development",
        "subject to the terms of the common development and distribution",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "fsf-all-permissive",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "all-rights-reserved",
        "reproduced",
        "no part of this (?:[^ ]+ ){1,2}may be reproduced",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
)

_LICENSE_URLS = (
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "org", "mit license org"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("lppl", "lppl", "latex project org lppl"),
)

_VERSIONED_NAMES = (
    (
        "apache-2",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE_WORD}d?"),
    (
        "apache-2",
        "apache",
        f"(?:under(?: the)?|{LICENSE_WORD}) apache {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 1",
    ),
    (
        "agpl-3",
        "affero",
        f"(?:gnu )?affero (?:general public {LICENSE_WORD}|gpl) {VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3", "agpl agpl3 agplv3", f"(?:gnu )?agpl ?{VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-3",
        "lesser",
        f"(?:gnu )?lesser (?:general public {LICENSE_WORD}|gpl) {VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:general public {LICENSE_WORD}|gpl) {VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2",
        "library",
        f"(?:gnu )?library general public {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-3", "lgpl lgpl3 lgplv3", f"(?:gnu )?lgpl ?{VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"(?:gnu )?lgpl ?{VERSION_PREFIX}2 1"),
    ("lgpl-2", "lgpl lgpl2 lgplv2", f"(?:gnu )?lgpl ?{VERSION_PREFIX}2(?: 0)?"),
    (
        "gpl-3-or-later",
        "gnu",
        f"gnu general public {LICENSE_WORD} {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        "gnu",
        f"gnu general public {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        "gpl gpl3 gplv3",
        f"(?:gnu )?gpl ?{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        "gpl gpl2 gplv2",
        f"(?:gnu )?gpl ?{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-3",
        "general",
        f"(?:gnu )?general public {LICENSE_WORD} (?:gpl )?{VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "gpl-2",
        "general",
        f"(?:gnu )?general public {LICENSE_WORD} (?:gpl )?{VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-1", "general", f"(?:gnu )?general public {LICENSE_WORD} version 1"),
    ("gpl-3", "gpl gpl3 gplv3", f"(?:gnu )?gpl ?{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "gpl gpl2 gplv2", f"(?:gnu )?gpl ?{VERSION_PREFIX}2(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:gnu )?(?:free documentation {LICENSE_WORD}|gfdl) {VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:gnu )?(?:free documentation {LICENSE_WORD}|gfdl) {VERSION_PREFIX}1 2",
    ),
    (
        "mpl-2",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}1 1",
    ),
    (
        "epl-2",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_WORD}|epl) {VERSION_PREFIX}2 0",
    ),
    (
        "epl-1",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_WORD}|epl) {VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {VERSION_PREFIX}1 1",
    ),
    ("artistic-2", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}2 0"),
    ("artistic-1", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}1 0"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd(?: {LICENSE_WORD})?|original bsd {LICENSE_WORD}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE_WORD}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd(?: {LICENSE_WORD})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE_WORD}"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2|two) clause bsd(?: {LICENSE_WORD})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {LICENSE_WORD}"),
    (
        "0bsd",
        "bsd 0bsd",
        f"(?:bsd zero clause|zero clause bsd|0bsd)(?: {LICENSE_WORD})?",
    ),
    ("mit-0", "attribution", "mit no attribution"),
    ("boost-1", "boost", f"boost software {LICENSE_WORD}(?: {VERSION_PREFIX}1 0)?"),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:sil )?(?:open font {LICENSE_WORD}|ofl) {VERSION_PREFIX}1 1",
    ),
    (
        "afl-3",
        "academic afl",
        f"(?:academic free {LICENSE_WORD}|afl) {VERSION_PREFIX}3 0",
    ),
    (
        "osl-3",
        "software osl",
        f"(?:open software {LICENSE_WORD}|osl) {VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2",
        "educational",
        f"educational community {LICENSE_WORD} {VERSION_PREFIX}2 0",
    ),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {LICENSE_WORD}|busl) {VERSION_PREFIX}1 1",
    ),
    ("elastic-2", "elastic", f"elastic {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?"),
    (
        "mulan-2",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE_WORD}) {VERSION_PREFIX}2",
    ),
    ("cc-by-nc-nd", "nc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{LICENSE_WORD}d?)"),
    ("cc0", "cc0 zero", f"cc0(?: 1 0)?|{CC}zero"),
    ("cc-by-nc-nd", "attribution", f"{CC}?attribution {NC} {ND}"),
    ("cc-by-nc-sa", "attribution", f"{CC}?attribution {NC} {SA}"),
    ("cc-by-nc", "attribution", f"{CC}?attribution {NC}"),
    ("cc-by-nd", "attribution", f"{CC}?attribution {ND}"),
    ("cc-by-sa", "attribution", f"{CC}?attribution {SA}"),
    (
        "cc-by",
        "attribution",
        f"{CC}attribution|attribution [1-4] [05] (?:international|unported|generic)",
    ),
    (
        "cc-by-nc-nd",
        "namensnennung",
        f"{CC}?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        f"{CC}?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", f"{CC}?namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        f"{CC}?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", f"{CC}namensnennung"),
    (
        "cc-by-nc",
        "commerciale",
        f"{CC}?(?:attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "partage",
        f"{CC}?(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    ("cc-by-nd", "modification", f"{CC}?(?:attribution|paternité) pas de modification"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        f"{CC}?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        f"{CC}?(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by", "atribución reconocimiento", f"{CC}(?:atribución|reconocimiento)"),
)

_NAMES = (
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat) (?:style )?{LICENSE_WORD}d?",
    ),
    (
        "mit",
        "license licence licensed licenced",
        f"{LICENSE_WORD}(?:d under(?: the)?)? mit",
    ),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licencia", "licencia mit"),
    ("apache", "apache", f"apache (?:software )?{LICENSE_WORD}"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia) apache"),
    (
        "agpl",
        "affero agpl",
        f"(?:gnu )?(?:affero (?:general public {LICENSE_WORD}|gpl)|agpl)",
    ),
    (
        "lgpl",
        "general lgpl",
        f"(?:gnu )?(?:(?:lesser|library) general public {LICENSE_WORD}|lgpl)",
    ),
    ("gpl", "general", f"(?:gnu )?general public {LICENSE_WORD}"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE_WORD}d?|under (?:the )?gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gfdl", "documentation gfdl", f"(?:gnu )?free documentation {LICENSE_WORD}|gfdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE_WORD}d?"),
    ("isc", "isc", f"isc {LICENSE_WORD}d?|{LICENSE_WORD} isc"),
    ("x11", "x11", f"x11 {LICENSE_WORD}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE_WORD}"),
    ("npl", "netscape", f"netscape public {LICENSE_WORD}"),
    ("epl", "eclipse", f"eclipse public {LICENSE_WORD}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE_WORD}"),
    ("cpl", "common", f"common public {LICENSE_WORD}"),
    ("cpal", "attribution", f"common public attribution {LICENSE_WORD}"),
    (
        "cddl",
        "development cddl",
        f"common development and distribution {LICENSE_WORD}|cddl {VERSION_PREFIX}1 [01]",
    ),
    ("eupl", "european eupl", f"european union public {LICENSE_WORD}|eupl"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {LICENSE_WORD}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_WORD}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {LICENSE_WORD}"),
    ("php", "php", f"php {LICENSE_WORD}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE_WORD}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_WORD}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE_WORD}"),
    ("openldap", "openldap", f"openldap public {LICENSE_WORD}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE_WORD}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE_WORD}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE_WORD}"),
    ("apsl", "apple", f"apple public source {LICENSE_WORD}"),
    ("ipl", "ibm", f"ibm public {LICENSE_WORD}"),
    ("upl", "permissive", f"universal permissive {LICENSE_WORD}"),
    ("zpl", "zope", f"zope public {LICENSE_WORD}"),
    ("qpl", "q", f"q public {LICENSE_WORD}"),
    ("lppl", "latex", f"latex project public {LICENSE_WORD}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_WORD}"),
    ("afl", "academic", f"academic free {LICENSE_WORD}"),
    ("osl", "software", f"open software {LICENSE_WORD}"),
    ("nasa-osa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {LICENSE_WORD}",
    ),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_WORD}"),
    ("vim", "vim", f"vim {LICENSE_WORD}"),
    ("blue-oak", "oak", f"blue oak model {LICENSE_WORD}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {LICENSE_WORD}"),
    ("unlicense", "unlicense", f"(?:the|{LICENSE_WORD}) unlicense"),
    ("sspl", "server sspl", f"server side public {LICENSE_WORD}|sspl"),
    ("busl", "business", f"business source {LICENSE_WORD}"),
    ("fsl", "functional", f"functional source {LICENSE_WORD}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-nc", "polyform", f"polyform {NC}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_WORD}"),
    (
        "openrail",
        "rail openrail",
        "(?:creativeml|bigscience) open ?rail(?: m)?|openrail",
    ),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE_WORD})"),
    ("odbl", "database odbl", f"open database {LICENSE_WORD}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {LICENSE_WORD}|odc by"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE_WORD}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE_WORD} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {LICENSE_WORD} agreement) sharing",
    ),
    ("open-government", "government", f"open government {LICENSE_WORD}"),
    ("etalab", "ouverte etalab", "licence ouverte|etalab 2 0"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {LICENSE_WORD}|licence art libre"),
    ("open-publication", "publication", f"open publication {LICENSE_WORD}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {LICENSE_WORD}"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
)

_STATEMENTS = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte (?:sind )?vorbehalten"),
    (
        "all-rights-reserved",
        "droits",
        "tous (?:les )?droits (?:sont )?r[eéÉ]serv[eéÉ]s",
    ),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE_WORD} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?prohibited",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("no-redistribution", "redistributed", "may not be (?:[^ ]+ ){0,5}redistributed"),
    (
        "no-mining",
        "mining",
        "rights (?:are reserved including those )?for text and data mining",
    ),
    (
        "no-mining",
        "train",
        "(?:may|must) not be used to train (?:[^ ]+ ){0,3}(?:models?|systems?)",
    ),
)

_HINTS = (
    ("creative-commons", "commons", "creative commons"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("copyright-notice", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9]{2}"),
    (
        "license-file",
        "file",
        f"see the (?:accompanying )?(?:file (?:{LICENSE_WORD}|copying)|(?:{LICENSE_WORD}|copying)(?: txt| md)? file)",
    ),
    ("dual-license", "dual", f"dual {LICENSE_WORD}d"),
)


def _build_rules(
    entries: tuple[tuple[str, str, str], ...], priority: int, pinned: bool = False
) -> list[LicenseRule]:
    return [
        LicenseRule(label, tuple(keywords.split()), pattern, priority, pinned)
        for label, keywords, pattern in entries
    ]


RULES = (
    *_build_rules(_IDENTIFIERS, 100),
    *_build_rules(_CLAUSES, 95),
    *_build_rules(_CORE_PHRASES, 90, pinned=True),
    *_build_rules(_LICENSE_URLS, 85),
    *_build_rules(_VERSIONED_NAMES, 80),
    *_build_rules(_NAMES, 60),
    *_build_rules(_STATEMENTS, 50),
    *_build_rules(_HINTS, 25),
)
