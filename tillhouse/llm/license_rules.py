"""License detection rules that match license names, identifiers and characteristic phrases.

Patterns are regular expressions over normalized text: lowercase words separated by single spaces,
without ASCII punctuation, so "Apache-2.0" becomes "apache 2 0". Every match must contain one of the
rule's keywords as a whole word. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature. Unlabeled rules only suppress overlapping matches; base labels are never suppressed."""

    label: str | None
    keywords: str
    pattern: str
    priority: int
    is_base: bool = False


LICENSE = "licen[sc]e"
VERSION = "(?:version |ver |v ?)?"
OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
OF_THE_LICENSE = f"(?: of the {LICENSE})?"
GPL = f"(?:gnu )?general public {LICENSE} (?:gpl )?{BY_FSF}{VERSION}"
LGPL = (
    f"(?:gnu )?(?:lesser|library) general public {LICENSE} (?:lgpl )?{BY_FSF}{VERSION}"
)
AGPL = f"(?:gnu )?affero general public {LICENSE} (?:agpl )?{BY_FSF}{VERSION}"
ATTRIBUTION = "creative commons attribution"
NON_COMMERCIAL = "non ?commercial"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
SHARE_ALIKE = "share ?alike"
CC_URL = "creativecommons org licenses"
WORD_GAP = "(?:[^ ]+ ){0,12}?"

# Phrases that negate a license or would otherwise cause false positives.
NEGATION_SIGNATURES = (
    (
        None,
        "not",
        f"not (?:licen[sc]ed|released|distributed|available) under (?:[^ ]+ ){{1,6}}?{LICENSE}",
    ),
    (
        None,
        "not",
        "not (?:licen[sc]ed|released|distributed|available) under (?:the )?(?:[al]?gpl(?:v[23])?|cc by)",
    ),
    (
        None,
        "longer",
        f"no longer (?:licen[sc]ed|available|distributed) under (?:[^ ]+ ){{1,6}}?{LICENSE}",
    ),
    (None, "domain", "not (?:yet )?(?:in|part of) the public domain"),
    (None, "domain", "public domain (?:names?|registry|registrars?|suffix)"),
    (
        None,
        "compatible incompatible",
        f"(?:in)?compatible with the (?:[^ ]+ ){{1,5}}?{LICENSE}",
    ),
    (None, "compatible incompatible", "[al]?gpl (?:in)?compatible"),
)

# Phrases from license texts and standard headers.
TEXT_SIGNATURES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "except as contained in this notice the name of the x consortium shall not be used",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of {WORD_GAP}contributors may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {LICENSE} version 2 0 the {LICENSE} you may not use this file except in",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu general public {LICENSE} is a free copyleft {LICENSE} for software",
    ),
    (
        "gpl-2.0",
        "guarantee",
        f"the gnu general public {LICENSE} is intended to guarantee your freedom to share",
    ),
    (
        "lgpl-3.0",
        "incorporates",
        f"this version of the gnu lesser general public {LICENSE} incorporates the terms",
    ),
    (
        "lgpl-2.1",
        "designated",
        f"the lesser general public {LICENSE} applies to some specially designated software",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "hpnd",
        "supporting",
        "both that copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "unicode",
        "unicode",
        "obtaining a copy of the unicode data files and any associated documentation",
    ),
    (
        "commons-clause",
        "sell",
        f"the {LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "proprietary",
        "medium",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
)

# License URLs.
URL_SIGNATURES = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", f"{CC_URL} by"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by (?:nc nd|nd nc)"),
)

# Names and identifiers that specify a version or variant.
VERSION_SIGNATURES = (
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {VERSION}2(?: 0)? {LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{LICENSE}|identifier|under(?: the)?) apache {VERSION}2 0",
    ),
    ("gpl-1.0", "general", f"{GPL}1(?: 0)?"),
    ("gpl-2.0", "general", f"{GPL}2(?: 0)?"),
    ("gpl-3.0", "general", f"{GPL}3(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{GPL}2(?: 0)?{OF_THE_LICENSE} {OR_LATER}"),
    ("gpl-3.0-or-later", "general", f"{GPL}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl(?: {VERSION}|v)?2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl(?: {VERSION}|v)?3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl gpl2 gplv2", f"gpl(?: {VERSION}|v)?2(?: 0)? {OR_LATER}"),
    ("gpl-3.0-or-later", "gpl gpl3 gplv3", f"gpl(?: {VERSION}|v)?3(?: 0)? {OR_LATER}"),
    ("lgpl-2.0", "general", f"{LGPL}2(?: 0)?"),
    ("lgpl-2.1", "general", f"{LGPL}2 1"),
    ("lgpl-3.0", "general", f"{LGPL}3(?: 0)?"),
    ("lgpl-2.0-or-later", "general", f"{LGPL}2(?: 0)?{OF_THE_LICENSE} {OR_LATER}"),
    ("lgpl-2.1-or-later", "general", f"{LGPL}2 1{OF_THE_LICENSE} {OR_LATER}"),
    ("lgpl-3.0-or-later", "general", f"{LGPL}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}"),
    ("lgpl-2.0", "lgpl lgpl2 lgplv2", f"lgpl(?: {VERSION}|v)?2(?: 0)?"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?: {VERSION}|v)?2 1"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl(?: {VERSION}|v)?3(?: 0)?"),
    ("lgpl-2.1-or-later", "lgpl lgpl2 lgplv2", f"lgpl(?: {VERSION}|v)?2 1 {OR_LATER}"),
    (
        "lgpl-3.0-or-later",
        "lgpl lgpl3 lgplv3",
        f"lgpl(?: {VERSION}|v)?3(?: 0)? {OR_LATER}",
    ),
    ("agpl-1.0", "affero", f"{AGPL}1(?: 0)?"),
    ("agpl-3.0", "affero", f"{AGPL}3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"{AGPL}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}"),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl(?: {VERSION}|v)?3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "agpl agpl3 agplv3",
        f"agpl(?: {VERSION}|v)?3(?: 0)? {OR_LATER}",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION}1 3",
    ),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}1 0"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}1 1"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}2 0"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION}1 1",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}2 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION}2 1"),
    ("afl-3.0", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION}3 0"),
    ("osl-2.1", "software osl", f"(?:open software {LICENSE}|osl) {VERSION}2 1"),
    ("osl-3.0", "software osl", f"(?:open software {LICENSE}|osl) {VERSION}3 0"),
    ("ofl-1.1", "font ofl", f"(?:open font {LICENSE}|ofl) {VERSION}1 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {LICENSE}|lppl) (?:either )?{VERSION}1 3[abc]?",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {LICENSE}|ecl) {VERSION}2 0",
    ),
    ("apsl-2.0", "apple apsl", f"(?:apple public source {LICENSE}|apsl) {VERSION}2 0"),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("0bsd", "bsd 0bsd", "0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd {LICENSE}",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd {LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd {LICENSE}",
    ),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit-0", "spdx attribution", "spdx license identifier mit 0|mit no attribution"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("cc0-1.0", "cc0 zero", "cc0|creative commons zero|cc zero"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-sa", "attribution", f"{ATTRIBUTION} {SHARE_ALIKE}"),
    ("cc-by-nd", "attribution", f"{ATTRIBUTION} {NO_DERIVATIVES}"),
    ("cc-by-nc", "attribution", f"{ATTRIBUTION} {NON_COMMERCIAL}"),
    ("cc-by-nc-sa", "attribution", f"{ATTRIBUTION} {NON_COMMERCIAL} {SHARE_ALIKE}"),
    ("cc-by-nc-nd", "attribution", f"{ATTRIBUTION} {NON_COMMERCIAL} {NO_DERIVATIVES}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nd", "modification", "attribution pas de modification"),
    ("cc-by-nc", "commerciale", "attribution pas d(?: |’)utilisation commerciale"),
    (
        "cc-by-nc-sa",
        "commerciale",
        "attribution pas d(?: |’)utilisation commerciale partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc-nd",
        "commerciale",
        "attribution pas d(?: |’)utilisation commerciale pas de modification",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nc-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial compartir ?igual",
    ),
    (
        "cc-by-nc-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial sin ?derivadas?",
    ),
    (
        "cdla-permissive",
        "cdla community",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla community",
        f"(?:cdla|community data {LICENSE} agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {NON_COMMERCIAL}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("ogl-canada", "canada", f"open government {LICENSE} canada"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
)

# The four most common license names. Their labels are reported even when a more specific rule takes precedence.
BASE_SIGNATURES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

# Names without a version.
NAME_SIGNATURES = (
    ("gpl", "general", f"general public {LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|under (?:the )?gpl|gpl {LICENSE}d?"),
    ("gpl", "générale", "licence publique générale gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) general public {LICENSE}"),
    ("lgpl", "lgpl lesser", "lgpl|lesser gpl"),
    ("agpl", "affero agpl", f"(?:gnu )?affero (?:general public {LICENSE}|gpl)|agpl"),
    ("gfdl", "documentation gfdl", f"gnu free documentation {LICENSE}|gfdl"),
    ("apache", "apache", f"apache (?:licence|licen[sc]ed|software {LICENSE})"),
    ("mit", "licence licensed licenced", "mit (?:licence|licen[sc]ed)"),
    ("mit", "license licence licencia", f"(?:{LICENSE}|licencia) mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("isc", "isc", f"isc {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {LICENSE}"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("busl-1.1", "business busl", f"business source {LICENSE}|busl 1 1"),
    ("sspl-1.0", "server sspl", f"server side public {LICENSE}|sspl {VERSION}1"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION}2"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}|under the same terms as ruby"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("w3c", "w3c", f"w3c (?:software (?:notice )?(?:and )?)?(?:document )?{LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("mulanpsl", "mulan mulanpsl", f"mulan ?psl|mulan permissive software {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {LICENSE}|ohl)"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {LICENSE}"),
    ("openrail", "openrail rail", f"openrail|open rail (?:m|{LICENSE})"),
    ("odbl-1.0", "database odbl", f"open database {LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", "open data commons attribution|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("ogl-uk", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("nlod", "norwegian", f"norwegian {LICENSE} for open government data"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("opubl-1.0", "publication", f"open publication {LICENSE}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:attribution|namensnennung|atribución|reconocimiento|paternité)",
    ),
)

# Statements that waive or reserve rights without naming a license.
STATEMENT_SIGNATURES = (
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software|text|image) is (?:in the )?public domain",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "(?:werk|text|datei) ist gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    (
        "proprietary",
        "proprietary",
        "proprietary (?:and )?confidential|confidential (?:and )?proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work|website) may be reproduced",
    ),
    (
        "proprietary",
        "written",
        f"may not be (?:copied|reproduced) {WORD_GAP}written (?:permission|consent)",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal )?{NON_COMMERCIAL} (?:use|purposes) only",
    ),
    (
        "no-mining",
        "mining",
        f"rights {WORD_GAP}text and data mining|text and data mining is prohibited",
    ),
    (
        "no-mining",
        "train",
        "may not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
)

# Hints that some license or copyright applies.
HINT_SIGNATURES = (
    (
        "creative-commons",
        "commons",
        f"creative commons {LICENSE}|(?:licence|licencia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("free-software", "redistribute", "is free software you can redistribute it"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
)

# A rule's priority is also the confidence score of its matches, as a percentage.
RULES = (
    *(Rule(*signature, 100) for signature in NEGATION_SIGNATURES),
    *(Rule(*signature, 99) for signature in TEXT_SIGNATURES),
    *(Rule(*signature, 95) for signature in URL_SIGNATURES),
    *(Rule(*signature, 90) for signature in VERSION_SIGNATURES),
    *(Rule(*signature, 75, is_base=True) for signature in BASE_SIGNATURES),
    *(Rule(*signature, 75) for signature in NAME_SIGNATURES),
    *(Rule(*signature, 50) for signature in STATEMENT_SIGNATURES),
    *(Rule(*signature, 25) for signature in HINT_SIGNATURES),
)
