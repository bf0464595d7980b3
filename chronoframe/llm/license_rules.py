"""Signatures of licences, matched against words in lower case joined by single spaces.

A line names the label, a keyword without which no pattern of the line can match, and
patterns separated by " ; ". Earlier lines take priority over later ones where detections overlap.
"""

#: Titles, grants and telling sentences.
SIGNATURES = r"""
agpl-3.0 | affero | (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)? ; affero gpl v?3
agpl-3.0 | agpl | agpl ?v?3(?: 0)?(?: only| or later)? ; gnu org licenses agpl 3 0(?: en)? html
agpl-1.0 | affero | affero general public license version 1(?: 0)?
agpl | affero | (?:gnu )?affero general public license
agpl | agpl | agplv? license
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?
lgpl-3.0 | lgpl | lgpl ?v?3(?: 0)?(?: only| or later)? ; gnu org licenses lgpl 3 0(?: en)? html
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2 1
lgpl-2.1 | lgpl | lgpl ?v?2 1(?: only| or later)? ; gnu org licenses old licenses lgpl 2 1
lgpl-2.0 | library | (?:gnu )?library general public license(?: (?:version|v) ?2(?: 0)?)?
lgpl | lesser | (?:gnu )?lesser general public license
gfdl-1.3 | free documentation | free documentation license version 1 3
gfdl-1.3 | gfdl | gfdl 1 3
gfdl-1.2 | free documentation | free documentation license version 1 2
gfdl-1.1 | free documentation | free documentation license version 1 1
gfdl | free documentation | (?:gnu )?free documentation license
gpl-3.0 | general public license | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?(?: of the license)?
gpl-3.0 | gpl | gnu gpl v?3 ; gpl ?v?3(?: 0)?(?: only| or later)? ; gnu org licenses gpl 3 0(?: en)? html
gpl-2.0 | general public license | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2(?: 0)?(?: of the license)?
gpl-2.0 | gpl | gnu gpl v?2 ; gpl ?v?2(?: 0)?(?: only| or later)? ; gnu org licenses old licenses gpl 2 0
gpl-1.0 | general public license | general public license (?:version|v) ?1(?: 0)?
gpl | free software | this program is free software you can redistribute it and or modify it ; published by the free software foundation
gpl | received a copy | you should have received a copy of the gnu (?:lesser |affero )?general public license
gpl | gpl | (?:under|licensed) (?:the )?(?:terms of the )?(?:gnu )?gpl ; gpl licensed ; gpl license
apache-2.0 | apache | apache (?:software )?license(?: version)?(?: v)? ?2(?: 0)? ; apache 2(?: 0)? license ; apache org licenses license 2 0(?: txt| html)? ; licensed under (?:the )?apache 2(?: 0)?
apache-1.1 | apache | apache (?:software )?license(?: version)? 1 1 ; products derived from this software may not be called apache
apache-1.0 | apache | apache (?:software )?license(?: version)? 1 0
apache | apache | apache (?:software )?license
apache-2.0 | required by applicable | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | mit | (?:the )?mit license(?: mit)? ; mit x11 license ; expat mit ; mit licensed ; under (?:the )?mit ; opensource org licenses mit(?: license)?(?: php)?
mit-0 | mit | mit no attribution ; mit 0 license
x11 | x11 | (?:the )?x11 license
x11 | x consortium | x consortium shall not be used in advertising
expat | expat | (?:the )?expat license
isc | permission to use copy | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc | (?:the )?isc license ; opensource org licenses isc
0bsd | zero clause | zero clause bsd(?: license)? ; bsd zero clause(?: license)?
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?
bsd-3-clause | endorse | neither the name of .{1,80}? nor the names of its contributors may be used to endorse
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: license)? ; opensource org licenses bsd 3 clause
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: license)? ; opensource org licenses bsd 2 clause
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd | bsd | bsd (?:style )?licen[cs]ed? ; under (?:the |a )?bsd
mpl-2.0 | mozilla | mozilla public license(?: version)?(?: v)? ?2(?: 0)? ; mozilla org (?:en us )?mpl 2 0 ; subject to the terms of the mozilla public license
mpl-1.1 | mozilla | mozilla public license(?: version)? 1 1
mpl-1.0 | mozilla | mozilla public license(?: version)? 1 0
mpl | mozilla | mozilla public license
epl-2.0 | eclipse | eclipse public license(?: version)?(?: v)? ?2(?: 0)? ; eclipse org legal epl 2 0
epl-1.0 | eclipse | eclipse public license(?: version)?(?: v)? ?1(?: 0)? ; eclipse org legal epl v10
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license(?: v ?1 0)?
cddl-1.1 | common development | common development and distribution license(?: cddl)?(?: version)? 1 1
cddl-1.0 | common development | common development and distribution license(?: cddl)?(?: version 1 0)?
cpl-1.0 | common public | common public license(?: version)?(?: 1 0)?
cpal-1.0 | common public attribution | common public attribution license(?: version)?(?: 1 0)?
eupl-1.2 | european union | european union public licen[cs]e(?: v| version)? ?1 2
eupl-1.1 | european union | european union public licen[cs]e(?: v| version)? ?1 1
eupl | european union | european union public licen[cs]e
osl-3.0 | open software | open software license(?: v| version)? ?3(?: 0)?
osl-2.1 | open software | open software license(?: v| version)? ?2 1
afl-3.0 | academic free | academic free license(?: v| version)? ?3(?: 0)?
afl-2.1 | academic free | academic free license(?: v| version)? ?2 1
artistic-2.0 | artistic | artistic license(?: version)? 2(?: 0)?
artistic-1.0 | artistic | artistic license(?: version)?(?: 1(?: 0)?)?
artistic-1.0 | same terms | same terms as perl(?: itself)?
bsl-1.0 | boost | boost software license(?: version)?(?: 1 0)? ; boost org license 1 0 txt
busl-1.1 | business source | business source license(?: 1 1)?
sspl-1.0 | server side | server side public license(?: version)?(?: 1)?
elastic-2.0 | elastic | elastic license(?: 2 0)?
zlib | provided as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib | zlib | zlib(?: libpng)? license
libpng | libpng | libpng license(?: version 2)?
unlicense | unencumbered | this is free and unencumbered software released into the public domain
unlicense | unlicense | (?:the )?unlicense ; unlicense org
wtfpl | do what the | do what the .{1,8}? you want to public license
wtfpl | wtfpl | wtfpl(?: license)?(?: version)?(?: 2)?
ofl-1.1 | open font | (?:sil )?open font license(?: version)?(?: 1 1)?
ofl-1.1 | scripts sil | scripts sil org ofl
ipl-1.0 | ibm public | ibm public license(?: version)?(?: 1 0)?
ms-pl | microsoft public | microsoft public license(?: ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal license(?: ms rl)?
psf-2.0 | python software | python software foundation license(?: version 2)?
php-3.01 | php license | (?:the )?php license(?: version)?(?: 3 01)?
ruby | ruby license | ruby license
vim | vim license | vim license
w3c | w3c | w3c software (?:notice and )?(?:document )?license
openssl | openssl | openssl license ; product includes software developed by the openssl project
postgresql | postgresql | postgresql licen[cs]e
ncsa | illinois | university of illinois(?: ncsa)? open source license
upl-1.0 | universal permissive | universal permissive license(?: v| version)?(?: ?1 0)?
blueoak-1.0.0 | blue oak | blue oak model license(?: 1 0 0)?
cecill-2.1 | cecill | cecill(?: free software)?(?: license)?(?: agreement)?(?: version)? 2 1
cecill | cecill | cecill(?: b| c)? licen[cs]e
odbl-1.0 | open database | open database license(?: odbl)?(?: v| version)?(?: ?1 0)?
odc-by-1.0 | open data commons | open data commons attribution license(?: v ?1 0)?
pddl-1.0 | open data commons | open data commons public domain dedication(?: and license)?
openrail-m | openrail | (?:creativeml |bigscience )?openrail ?m?(?: license)?
openrail-m | open rail | open rail m license
llama-community | community license | llama ?[234]?(?: [1-9])? community license(?: agreement)?
cc0-1.0 | cc0 | cc0 1 0(?: universal)? ; cc0(?: license)?
cc0-1.0 | publicdomain | creativecommons org publicdomain zero 1 0
public-domain | public domain | (?:released|placed|dedicated|is) (?:in|into|to) the public domain ; public domain dedication
proprietary | all rights reserved | all rights reserved
proprietary | confidential | proprietary and confidential
proprietary | may not be | may not be (?:reproduced|copied|distributed)(?: or distributed)? without (?:prior )?(?:written )?permission
license-notice | licen | released under (?:the |an? )?(?:[a-z0-9]+ ){1,4}licen[cs]e ; licensed under (?:the |an? )?(?:[a-z0-9]+ ){1,4}licen[cs]e ; see (?:the )?licen[cs]e (?:file )?for (?:more )?(?:details|information)
"""

#: Creative Commons licences differ by terms and version only; each gets a title, a short name and an address.
CC_TERMS = {
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-sa": "attribution share ?alike",
    "by": "attribution",
}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")

#: Licences that are also found by their machine-readable tag.
TAGGED = """
agpl-3.0 gpl-3.0 gpl-2.0 lgpl-3.0 lgpl-2.1 apache-2.0 mit-0 mit isc 0bsd bsd-3-clause bsd-2-clause mpl-2.0 epl-2.0 epl-1.0
cddl-1.0 eupl-1.2 artistic-2.0 bsl-1.0 busl-1.1 zlib unlicense wtfpl ofl-1.1 odbl-1.0 upl-1.0 cc0-1.0 cc-by-4.0 cc-by-sa-4.0 psf-2.0
"""
