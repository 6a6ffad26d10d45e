"""Signatures of public licences, matched against words in lower case with single spaces.

Words are runs of letters and digits, so "Version 2.0" reads ``version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature: the label it gives, a literal part that any match holds, its expression and its certainty."""

    label: str
    keyword: str
    pattern: str
    certainty: float


# The copyright lines before a licence's text, which often reserve all rights although the licence then grants them.
NOTICE = r"(?:copyright(?: \S+){0,60} all rights reserved(?: \S+){0,30} )?"

_REDISTRIBUTION = r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_NO_ENDORSEMENT = r"endorse or promote products derived from this software without(?: specific)? prior written permission"

# Sentences that stand in the text of a licence itself.  Those that go on over several clauses
# contain what would tell of another licence.
SENTENCES = [
    ("bsd-4-clause", "advertising materials", NOTICE + _REDISTRIBUTION + r"(?: \S+){0,120} all advertising materials mentioning(?: \S+){0,120} " + _NO_ENDORSEMENT),
    ("bsd-3-clause", "endorse or promote", NOTICE + _REDISTRIBUTION + r"(?: \S+){0,150} " + _NO_ENDORSEMENT),
    ("gpl", "instead of this license", r"use the gnu (?:lesser|library) general public license instead of this license"),
    ("gpl-2", "general public license instead", r"is covered by the gnu (?:lesser|library) general public license instead"),
    ("gpl-3", "use with the gnu affero", r"use with the gnu affero general public license notwithstanding any other provision of this license(?: \S+){0,100} requirements of the gnu affero general public license section 13"),
    ("mit", "free of charge", NOTICE + r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "merge publish", r"to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit-0", "free of charge", NOTICE + r"permission is hereby granted free of charge to any person obtaining a copy of this software(?: \S+){0,80} sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("isc", "purpose with or without fee", NOTICE + r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "purpose with or without fee", NOTICE + r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software"),
    ("apache", "apache license", NOTICE + r"licensed under the apache license"),
    ("apache", "apache org licenses", r"you may obtain a copy of the license at (?:https? )?(?:www )?apache org licenses license 2 0"),
    ("apache", "except in compliance", r"you may not use this file except in compliance with the license"),
    ("apache", "perpetual worldwide", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of(?: \S+){1,30} may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-2-clause", "redistribution and use", NOTICE + _REDISTRIBUTION),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("gpl", "free software you can", r"is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-3", "free copyleft license", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2", "take away your freedom", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl", "everyone is permitted", r"everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("lgpl", "free software you can", r"is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "free software you can", r"is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl", "remote network interaction", r"remote network interaction use with the gnu general public license"),
    ("mpl-2", "mozilla public license", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1", "mozilla public license", r"the contents of this file are subject to the mozilla public license version 1 [01]"),
    ("epl", "eclipse public license", r"this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "common development and distribution", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("cc0", "dedicated the work to", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", "waived all copyright", r"has waived all copyright and related or neighboring rights"),
    ("wtfpl", "you just do what", r"you just do what the fuck you want to"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("boost", "boost software license", r"distributed under the boost software license version 1 0"),
    ("artistic", "perl itself", r"under the same terms as perl itself"),
    ("artistic", "the intent of this document", r"the intent of this document is to state the conditions under which(?: \S+){0,12} may be copied"),
    ("ofl", "open font license", r"this font software is licensed under the sil open font license"),
    ("python", "psf is making", r"psf is making python available to licensee on an as is basis"),
    ("ms-pl", "governs use of", r"this license governs use of the accompanying software if you use the software you accept this license"),
    ("public-domain", "public domain", r"(?:dedicated to|placed in(?:to)?|released (?:in)?to|is in) the public domain"),
    ("proprietary", "all rights reserved", r"(?:copyright (?:c )?(?:\w+ ){0,8})?all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "copying of this file", r"unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "prior written permission of", r"may not be (?:reproduced|copied|distributed|transmitted)(?: \w+){0,12} without the prior written permission of"),
]

# Names of licences: label, a literal part, the name's forms, and its short identifier if it has one.
NAMES = [
    ("mit", "mit", r"mit(?: x11)?(?: open source)? licen[cs]e", "mit"),
    ("mit", "expat", r"expat(?: open source)? licen[cs]e", ""),
    ("mit-0", "no attribution", r"mit no attribution(?: licen[cs]e)?", "mit 0"),
    ("x11", "x11", r"x11 licen[cs]e", "x11"),
    ("isc", "isc", r"isc licen[cs]e", "isc"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e(?: version)?(?: v?[12](?: [01])?)?", "apache 2 0"),
    ("apache-2", "apache", r"apache(?: software)? licen[cs]e(?: version)? v?2(?: 0)?", "apache 2 0"),
    ("apache-1", "apache", r"apache(?: software)? licen[cs]e(?: version)? v?1 [01]", "apache 1 1"),
    ("bsd", "bsd", r"(?:(?:new|modified|revised|simplified|free) )?bsd(?: style)? licen[cs]e", ""),
    ("bsd-2-clause", "clause", r"(?:2|two) clause bsd(?: licen[cs]e)?|bsd (?:2|two) clause(?: licen[cs]e)?", "bsd 2 clause"),
    ("bsd-3-clause", "clause", r"(?:3|three) clause bsd(?: licen[cs]e)?|bsd (?:3|three) clause(?: licen[cs]e)?", "bsd 3 clause"),
    ("bsd-4-clause", "clause", r"(?:4|four) clause bsd(?: licen[cs]e)?|bsd (?:4|four) clause(?: licen[cs]e)?", "bsd 4 clause"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd)(?: licen[cs]e)?", "0bsd"),
    ("gpl", "general public licen", r"(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: (?:version|v) ?[123](?: 0)?)?(?: or (?:any )?later)?", ""),
    ("gpl-2", "general public licen", r"(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2(?: 0)?", "gpl 2 0"),
    ("gpl-3", "general public licen", r"(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?", "gpl 3 0"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?", "gpl 2 0 only"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?", "gpl 3 0 only"),
    ("lgpl", "general public licen", r"(?:gnu )?(?:lesser|library) general public licen[cs]e(?: (?:version|v) ?[23](?: [01])?)?", "lgpl 3 0"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl ?v?[23](?: [01])?", "lgpl 2 1"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e(?: (?:version|v) ?[13](?: 0)?)?", "agpl 3 0"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e(?: version 1 [123])?", "gfdl 1 3"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ""),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?2 0", "mpl 2 0"),
    ("mpl-1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?1 [01]", "mpl 1 1"),
    ("epl", "eclipse", r"eclipse public licen[cs]e(?: (?:version|v)? ?[12] 0)?", "epl 2 0"),
    ("edl", "eclipse", r"eclipse distribution licen[cs]e(?: (?:version|v)? ?1 0)?", ""),
    ("eupl", "european union", r"european union public licen[cs]e(?: (?:version|v)? ?1 [012])?", "eupl 1 2"),
    ("cddl", "common development", r"common development and distribution licen[cs]e(?: (?:version )?1 [01])?", "cddl 1 0"),
    ("cpl", "common public", r"common public licen[cs]e(?: (?:version )?1 0)?", "cpl 1 0"),
    ("cpal", "common public attribution", r"common public attribution licen[cs]e(?: (?:version )?1 0)?", "cpal 1 0"),
    ("ipl", "ibm public", r"ibm public licen[cs]e(?: (?:version )?1 0)?", "ipl 1 0"),
    ("artistic", "artistic", r"artistic licen[cs]e(?: (?:version )?[12] 0)?", "artistic 2 0"),
    ("boost", "boost", r"boost software licen[cs]e(?: (?:version )?1 0)?", "bsl 1 0"),
    ("busl", "business source", r"business source licen[cs]e(?: (?:version )?1 1)?", "busl 1 1"),
    ("elastic", "elastic", r"elastic licen[cs]e(?: (?:version )?2(?: 0)?)?", "elastic 2 0"),
    ("sspl", "server side", r"server side public licen[cs]e(?: (?:version |v ?)?1)?", "sspl 1 0"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", "zlib"),
    ("libpng", "libpng", r"libpng licen[cs]e(?: version 2)?", "libpng 2 0"),
    ("curl", "curl", r"curl licen[cs]e", "curl"),
    ("openssl", "openssl", r"openssl(?: ssleay)? licen[cs]e", "openssl"),
    ("php", "php", r"php licen[cs]e(?: (?:version )?3 01?)?", "php 3 01"),
    ("python", "python", r"python(?: software foundation)? licen[cs]e(?: (?:version )?2)?", "psf 2 0"),
    ("ruby", "ruby", r"ruby licen[cs]e", "ruby"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", "postgresql"),
    ("sleepycat", "sleepycat", r"sleepycat licen[cs]e", "sleepycat"),
    ("vim", "vim", r"vim licen[cs]e", "vim"),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)? licen[cs]e", "w3c"),
    ("unicode", "unicode", r"unicode licen[cs]e(?: agreement)?(?: v3)?", "unicode 3 0"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e", "ncsa"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e(?: (?:version |v ?)?1 0)?", "upl 1 0"),
    ("ecl", "educational community", r"educational community licen[cs]e(?: (?:version )?2 0)?", "ecl 2 0"),
    ("afl", "academic free", r"academic free licen[cs]e(?: (?:version |v ?)?[123] [012])?", "afl 3 0"),
    ("osl", "open software", r"open software licen[cs]e(?: (?:version |v ?)?[123] [01])?", "osl 3 0"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", "ms pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e", "ms rl"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e(?: (?:version )?1 [01])?", "ofl 1 1"),
    ("lppl", "latex project", r"latex project public licen[cs]e(?: (?:version )?1 [0-3]c?)?", "lppl 1 3c"),
    ("mulan", "mulan", r"mulan (?:psl|permissive software licen[cs]e)(?: v?[12])?", "mulanpsl 2 0"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: free software)? licen[cs]e(?: agreement)?", "cecill 2 1"),
    ("qpl", "q public", r"q public licen[cs]e(?: (?:version )?1 0)?", "qpl 1 0"),
    ("wtfpl", "public licen", r"do what the fuck you want to public licen[cs]e", "wtfpl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", "unlicense"),
    ("odbl", "database licen", r"open (?:data commons )?(?:open )?database licen[cs]e(?: v?1 0)?", "odbl 1 0"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e(?: v?1 0)?", "odc by 1 0"),
    ("pddl", "public domain dedication", r"(?:open data commons )?public domain dedication and licen[cs]e", "pddl 1 0"),
    ("ogl", "open government", r"open government licen[cs]e(?: v?[123] 0)?", "ogl uk 3 0"),
    ("cdla", "community data", r"community data licen[cs]e agreement(?: (?:permissive|sharing))?", "cdla permissive 2 0"),
    ("openrail", "rail", r"(?:creativeml |bigscience )?open ?rail(?: [ms])? licen[cs]e", ""),
    ("cc0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: licen[cs]e)?", "cc0 1 0"),
    ("cc0", "cc zero", r"(?:creative commons )?cc zero(?: 1 0)?(?: universal)?(?: licen[cs]e)?", ""),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?(?: licen[cs]e)?", "cc by 4 0"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?(?: licen[cs]e)?", "cc by sa 4 0"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?(?: licen[cs]e)?", "cc by nd 4 0"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?(?: licen[cs]e)?", "cc by nc 4 0"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?(?: licen[cs]e)?", "cc by nc sa 4 0"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?(?: licen[cs]e)?", "cc by nc nd 4 0"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: public)? licen[cs]e", ""),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: public)?(?: licen[cs]e)?", ""),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative|ative work)?s(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?", ""),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?", ""),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?", ""),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative|ative work)?s(?: [1-4] [05])?(?: international| unported)?(?: licen[cs]e)?", ""),
]

_GRANT = (
    r"(?:is |are )?(?:dual )?(?:licen[cs]ed|released|distributed|published|provided|(?:made )?available|redistributed|covered|governed)"
    r"(?: to you)? (?:under|by|with)(?: the)?(?: terms (?:and conditions )?of)?(?: the| an?)? "
)


def rules() -> list[Rule]:
    """All signatures, the most telling first: licence texts, identifiers, grants, then bare names."""
    texts = [Rule(label, keyword, pattern, 1.0) for label, keyword, pattern in SENTENCES]
    tags = [Rule(label, f"identifier {short}", rf"spdx license identifier {short}(?: only| or later)?", 0.98) for label, _, _, short in NAMES if short]
    grants = [Rule(label, keyword, rf"{_GRANT}(?:{name})", 0.9) for label, keyword, name, _ in NAMES]
    names = [Rule(label, keyword, name, 0.6) for label, keyword, name, _ in NAMES]
    return [*texts, *tags, *grants, *names]
