"""Signatures of software, data and content licenses, most telling first.

Three tiers of lines ``label gate pattern``: machine-readable tags and addresses, then named licenses
with their versions and sentences of license texts, then families without a version. Patterns see
lower-case words separated by single spaces: "Apache License, Version 2.0" is ``apache license
version 2 0``. The gate is a word that every match of the pattern contains.
"""

TAGS = r"""
apache-2.0 identifier spdx license identifier apache 2 0
apache-1.1 identifier spdx license identifier apache 1 1
mit identifier spdx license identifier mit
mit-0 identifier spdx license identifier mit 0
bsd-2-clause identifier spdx license identifier bsd 2 clause
bsd-3-clause identifier spdx license identifier bsd 3 clause
bsd-4-clause identifier spdx license identifier bsd 4 clause
0bsd identifier spdx license identifier 0bsd
gpl-1.0 identifier spdx license identifier gpl 1 0(?: only| or later)?
gpl-2.0 identifier spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0 identifier spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.0 identifier spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1 identifier spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0 identifier spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3.0 identifier spdx license identifier agpl 3 0(?: only| or later)?
mpl-1.1 identifier spdx license identifier mpl 1 1
mpl-2.0 identifier spdx license identifier mpl 2 0
epl-1.0 identifier spdx license identifier epl 1 0
epl-2.0 identifier spdx license identifier epl 2 0
eupl-1.2 identifier spdx license identifier eupl 1 2
cddl-1.0 identifier spdx license identifier cddl 1 0
cddl-1.1 identifier spdx license identifier cddl 1 1
isc identifier spdx license identifier isc
zlib identifier spdx license identifier zlib
bsl-1.0 identifier spdx license identifier bsl 1 0
busl-1.1 identifier spdx license identifier busl 1 1
unlicense identifier spdx license identifier unlicense
wtfpl identifier spdx license identifier wtfpl
cc0-1.0 identifier spdx license identifier cc0 1 0
cc-by-3.0 identifier spdx license identifier cc by 3 0
cc-by-4.0 identifier spdx license identifier cc by 4 0
cc-by-sa-3.0 identifier spdx license identifier cc by sa 3 0
cc-by-sa-4.0 identifier spdx license identifier cc by sa 4 0
cc-by-nc-4.0 identifier spdx license identifier cc by nc 4 0
cc-by-nd-4.0 identifier spdx license identifier cc by nd 4 0
cc-by-nc-sa-4.0 identifier spdx license identifier cc by nc sa 4 0
cc-by-nc-nd-4.0 identifier spdx license identifier cc by nc nd 4 0
ofl-1.1 identifier spdx license identifier ofl 1 1
artistic-2.0 identifier spdx license identifier artistic 2 0
postgresql identifier spdx license identifier postgresql
python-2.0 identifier spdx license identifier (?:python 2 0|psf 2 0)
odbl-1.0 identifier spdx license identifier odbl 1 0
sspl-1.0 identifier spdx license identifier sspl 1 0
apache-2.0 apache apache org licenses license 2 0(?: txt| html)?
apache-1.1 apache apache org licenses license 1 1
mit opensource opensource org licenses? mit(?: license)?(?: php)?
bsd-2-clause opensource opensource org licenses? bsd 2 clause
bsd-3-clause opensource opensource org licenses? bsd 3 clause
isc opensource opensource org licenses? isc
ms-pl opensource opensource org licenses? ms pl
ms-rl opensource opensource org licenses? ms rl
gpl-2.0 gnu gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 gnu gnu org licenses gpl 3 0
lgpl-2.1 gnu gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 gnu gnu org licenses lgpl 3 0
agpl-3.0 gnu gnu org licenses agpl 3 0
gfdl gnu gnu org licenses (?:old licenses )?fdl(?: 1 [123])?
mpl-2.0 mozilla mozilla org mpl 2 0
mpl-1.1 mozilla mozilla org mpl (?:1 1|mpl 1 1)
epl-1.0 eclipse eclipse org legal epl v10
epl-2.0 eclipse eclipse org legal epl (?:v20|2 0)
cc0-1.0 creativecommons creativecommons org publicdomain zero 1 0
public-domain creativecommons creativecommons org publicdomain mark 1 0
cc-by-2.0 creativecommons creativecommons org licenses by 2 [05]
cc-by-3.0 creativecommons creativecommons org licenses by 3 0
cc-by-4.0 creativecommons creativecommons org licenses by 4 0
cc-by-sa-2.0 creativecommons creativecommons org licenses by sa 2 [05]
cc-by-sa-3.0 creativecommons creativecommons org licenses by sa 3 0
cc-by-sa-4.0 creativecommons creativecommons org licenses by sa 4 0
cc-by-nd-3.0 creativecommons creativecommons org licenses by nd 3 0
cc-by-nd-4.0 creativecommons creativecommons org licenses by nd 4 0
cc-by-nc-3.0 creativecommons creativecommons org licenses by nc 3 0
cc-by-nc-4.0 creativecommons creativecommons org licenses by nc 4 0
cc-by-nc-sa-3.0 creativecommons creativecommons org licenses by nc sa 3 0
cc-by-nc-sa-4.0 creativecommons creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-3.0 creativecommons creativecommons org licenses by nc nd 3 0
cc-by-nc-nd-4.0 creativecommons creativecommons org licenses by nc nd 4 0
unlicense unlicense (?:http |https )?unlicense org
wtfpl wtfpl wtfpl net
ofl-1.1 sil scripts sil org ofl
odbl-1.0 opendatacommons opendatacommons org licenses odbl(?: 1 0)?
odc-by-1.0 opendatacommons opendatacommons org licenses by(?: 1 0)?
pddl-1.0 opendatacommons opendatacommons org licenses pddl(?: 1 0)?
cddl-1.0 opensource opensource org licenses? cddl 1 0?
artistic-2.0 opensource opensource org licenses? artistic license 2 0
ogl-uk nationalarchives nationalarchives gov uk doc open government licence(?: version [123])?
"""

NAMED = r"""
apache-2.0 apache (?:licensed under )?(?:the )?apache (?:software )?licen[sc]e (?:version |v )?2(?: 0)?
apache-2.0 apache apache (?:2 0|v2)(?: licen[sc]ed?)?
apache-2.0 apache apache licen[sc]e v2(?: 0)?
apache-1.1 apache apache (?:software )?licen[sc]e (?:version )?1 1
apache-1.0 apache apache (?:software )?licen[sc]e (?:version )?1 0
apache-2.0 conditions unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind
mit mit (?:released |licensed |distributed |available )?(?:under )?(?:the )?(?:terms of the )?mit licen[sc]e
mit mit mit x11 licen[sc]e
mit sublicense permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files.{0,200} sublicense
mit noninfringement merchantability fitness for a particular purpose and noninfringement
x11 x11 x11 licen[sc]e
expat expat expat licen[sc]e
bsd-2-clause bsd (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)?
bsd-2-clause freebsd freebsd licen[sc]e
bsd-3-clause bsd (?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?
bsd-4-clause bsd (?:original bsd|old bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[sc]e)?
0bsd bsd (?:zero clause bsd|0 clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd redistributions redistributions of source code must retain the (?:above )?copyright notice
bsd redistributions redistributions in binary form must reproduce the (?:above )?copyright notice
bsd-3-clause endorse may (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause advertising all advertising materials mentioning features or use of this software must display
gpl-1.0 gpl (?:gnu )?gpl ?v(?:ersion )?1(?: 0)?
gpl-1.0 gplv1 (?:gnu )?gplv1
gpl-2.0 gpl (?:gnu )?gpl (?:version |v )?2(?: 0)?(?: or (?:any )?later)?
gpl-2.0 gplv2 (?:gnu )?gplv2
gpl-3.0 gpl (?:gnu )?gpl (?:version |v )?3(?: 0)?(?: or (?:any )?later)?
gpl-3.0 gplv3 (?:gnu )?gplv3
gpl-2.0 general (?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )2(?: 0)?
gpl-3.0 general (?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3(?: 0)?
gpl-1.0 general (?:gnu )?general public licen[sc]e (?:version |v )1(?: 0)?
lgpl-2.0 library (?:gnu )?library general public licen[sc]e(?: version 2(?: 0)?)?
lgpl-2.1 lesser (?:gnu )?lesser general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )?2 1
lgpl-3.0 lesser (?:gnu )?lesser general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3(?: 0)?
lgpl-2.1 lgpl (?:gnu )?lgpl (?:version |v )?2 1
lgpl-3.0 lgpl (?:gnu )?lgpl (?:version |v )?3(?: 0)?
lgpl-3.0 lgplv3 (?:gnu )?lgplv3
agpl-3.0 affero (?:gnu )?affero general public licen[sc]e (?:version |v )3(?: 0)?
agpl-3.0 agpl (?:gnu )?agpl (?:version |v )?3(?: 0)?
agpl-3.0 agplv3 (?:gnu )?agplv3
gpl warranty this program is distributed in the hope that it will be useful but without any warranty
gpl redistribute this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
lgpl redistribute this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[sc]e
gfdl documentation gnu free documentation licen[sc]e(?: version 1 [123])?
mpl-1.0 mozilla mozilla public licen[sc]e (?:version |v )?1 0
mpl-1.1 mozilla mozilla public licen[sc]e (?:version |v )?1 1
mpl-2.0 mozilla mozilla public licen[sc]e (?:version |v )?2 0
mpl-2.0 mpl mpl (?:version |v )?2 0
mpl-1.1 mpl mpl (?:version |v )?1 1
mpl-2.0 mozilla this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0
epl-1.0 eclipse eclipse public licen[sc]e (?:version |v )?1 0
epl-2.0 eclipse eclipse public licen[sc]e (?:version |v )?2 0
edl-1.0 eclipse eclipse distribution licen[sc]e(?: (?:version |v )?1 0)?
eupl-1.1 european european union public licen[sc]e (?:version |v )?1 1
eupl-1.2 european european union public licen[sc]e (?:version |v )?1 2
cddl-1.0 distribution common development and distribution licen[sc]e (?:version )?1 0
cddl-1.1 distribution common development and distribution licen[sc]e (?:version )?1 1
cpl-1.0 common common public licen[sc]e (?:version )?1 0
cpal-1.0 attribution common public attribution licen[sc]e(?: version 1 0)?
ms-pl microsoft microsoft public licen[sc]e
ms-rl microsoft microsoft reciprocal licen[sc]e
isc isc isc licen[sc]e
isc granted permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
zlib zlib zlib(?: libpng)? licen[sc]e
zlib misrepresented the origin of this software must not be misrepresented
libpng libpng libpng licen[sc]e
bsl-1.0 boost boost software licen[sc]e(?: (?:version )?1 0)?
busl-1.1 business business source licen[sc]e(?: (?:version )?1 1)?
sspl-1.0 server server side public licen[sc]e(?: (?:version )?1(?: 0)?)?
elastic-2.0 elastic elastic licen[sc]e (?:version |v )?2 0
commons-clause commons commons clause licen[sc]e condition(?: v1 0)?
polyform polyform polyform (?:noncommercial|shield|small business|strict) licen[sc]e(?: 1 0 0)?
unlicense unencumbered this is free and unencumbered software released into the public domain
unlicense unlicense (?:released |licensed )?(?:under )?the unlicense
unlicense unencumbered free and unencumbered software
wtfpl fuck do what the fuck you want to public licen[sc]e
wtfpl wtfpl wtfpl(?: licen[sc]e)?
beerware beer beer ware licen[sc]e
beerware beerware beerware licen[sc]e
json evil the software shall be used for good not evil
artistic-1.0 artistic artistic licen[sc]e (?:version )?1 0
artistic-2.0 artistic artistic licen[sc]e (?:version )?2 0
perl perl same terms as perl(?: itself)?
psf python python software foundation licen[sc]e(?: version 2)?
php-3.01 php php licen[sc]e (?:version )?3 01
ruby ruby ruby licen[sc]e
postgresql postgresql postgresql licen[sc]e
openssl openssl openssl licen[sc]e
curl curl curl licen[sc]e
vim vim vim licen[sc]e
w3c w3c w3c software (?:notice and )?(?:and document )?licen[sc]e
unicode unicode unicode (?:inc )?licen[sc]e agreement
icu icu icu licen[sc]e
tcl tcl tcl tk licen[sc]e
nasa nasa nasa open source agreement(?: 1 3)?
ncsa ncsa (?:university of illinois )?ncsa open source licen[sc]e
afl-3.0 academic academic free licen[sc]e(?: (?:version |v )?3 0)?
osl-3.0 open open software licen[sc]e(?: (?:version |v )?3 0)?
ofl-1.1 sil sil open font licen[sc]e(?: (?:version )?1 1)?
upl-1.0 universal universal permissive licen[sc]e(?: v? ?1 0)?
qpl-1.0 q q public licen[sc]e(?: version 1 0)?
sleepycat sleepycat sleepycat licen[sc]e
intel intel intel (?:open source|simplified software) licen[sc]e
nvidia nvidia nvidia (?:software )?licen[sc]e agreement
cecill cecill cecill(?: [abc])?(?: licen[sc]e)?(?: v?2(?: [01])?)?
mulan mulan mulan (?:permissive|public) (?:software )?licen[sc]e(?: (?:v|version )?2)?
llama community llama [0-9](?: [0-9])? community licen[sc]e(?: agreement)?
openrail openrail (?:creativeml |bigscience |bigcode )?openrail(?: [ms]+)?(?: licen[sc]e)?
rail responsible responsible ai licen[sc]e
odbl-1.0 database (?:odc )?open database licen[sc]e(?: (?:v|version )?1 0)?
odc-by-1.0 commons open data commons attribution licen[sc]e(?: v1 0)?
pddl-1.0 dedication public domain dedication and licen[sc]e(?: v?1 0)?
cdla-permissive community community data licen[sc]e agreement permissive(?: [12] 0)?
cdla-sharing community community data licen[sc]e agreement sharing(?: 1 0)?
ogl-uk government open government licen[sc]e(?: (?:version |v )?[123] 0)?
etalab etalab (?:licence ouverte )?etalab(?: 2 0)?
dl-de deutschland datenlizenz deutschland(?: namensnennung)?(?: (?:version )?2 0)?
cc0-1.0 cc0 cc0(?: 1 0)?(?: universal)?
cc0-1.0 zero creative commons zero(?: v?1 0)?
cc-by-nc-nd nc cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa nc cc by nc sa(?: [1-4] [05])?
cc-by-nc nc cc by nc(?: [1-4] [05])?
cc-by-nd nd cc by nd(?: [1-4] [05])?
cc-by-sa sa cc by sa(?: [1-4] [05])?
cc-by-4.0 cc cc by 4 0
cc-by-3.0 cc cc by 3 0
cc-by-2.5 cc cc by 2 5
cc-by-2.0 cc cc by 2 0
cc-by-nc-nd noderivatives (?:creative commons )?attribution non ?commercial no ?derivatives(?: [1-4] [05])?
cc-by-nc-nd derivatives (?:creative commons )?attribution non ?commercial no derivatives(?: [1-4] [05])?
cc-by-nc-nd noderivs (?:creative commons )?attribution non ?commercial noderivs(?: [1-4] [05])?
cc-by-nc-sa sharealike (?:creative commons )?attribution non ?commercial sharealike(?: [1-4] [05])?
cc-by-nc-sa alike (?:creative commons )?attribution non ?commercial share alike(?: [1-4] [05])?
cc-by-nc noncommercial (?:creative commons )?attribution noncommercial(?: [1-4] [05])?
cc-by-nd noderivatives (?:creative commons )?attribution noderivatives(?: [1-4] [05])?
cc-by-sa sharealike (?:creative commons )?attribution sharealike(?: [1-4] [05])?
cc-by-sa alike (?:creative commons )?attribution share alike(?: [1-4] [05])?
cc-by-4.0 attribution creative commons attribution(?: licen[sc]e)? 4 0(?: international)?
cc-by-3.0 attribution creative commons attribution(?: licen[sc]e)? 3 0(?: unported)?
"""

FAMILIES = r"""
apache apache (?:the )?apache (?:software )?licen[sc]ed?
mit mit mit licensed
bsd bsd (?:the )?bsd (?:style )?licen[sc]e
gpl gpl (?:the )?(?:gnu )?gpl(?: licen[sc]ed?)?
gpl general (?:the )?(?:gnu )?general public licen[sc]e
lgpl lgpl (?:the )?(?:gnu )?lgpl(?: licen[sc]ed?)?
lgpl lesser (?:the )?(?:gnu )?lesser general public licen[sc]e
agpl affero (?:the )?(?:gnu )?affero general public licen[sc]e
agpl agpl (?:the )?(?:gnu )?agpl
mpl mozilla mozilla public licen[sc]e
epl eclipse eclipse public licen[sc]e
eupl european european union public licen[sc]e
cddl distribution common development and distribution licen[sc]e
cc creative creative commons(?: (?:attribution|public))?(?: licen[sc]e)?
cc-by cc cc by
ofl font open font licen[sc]e
artistic artistic artistic licen[sc]e
public-domain domain (?:released |dedicated |placed )?(?:in |into |to )?the public domain
public-domain domain public domain (?:work|dedication)
reserved reserved all rights (?:are )?reserved
reserved vorbehalten alle rechte vorbehalten
reserved réservés tous droits réservés
reserved reservados todos los derechos reservados
proprietary proprietary (?:confidential and proprietary|proprietary and confidential)
proprietary prohibited (?:unauthori[sz]ed|any) (?:copying|reproduction|distribution)(?: or (?:copying|reproduction|distribution))?(?: of this [a-z]+)? (?:is|are) (?:strictly )?prohibited
proprietary permission (?:may not|must not) be (?:reproduced|copied|distributed).{0,60} without (?:prior |express |written |prior written )?permission
proprietary evaluation for evaluation (?:purposes )?only
noncommercial commercial (?:for )?non commercial (?:use|purposes) only
noncommercial noncommercial (?:for )?noncommercial (?:use|purposes) only
noncommercial personal for personal (?:and non commercial )?use only
research research for research (?:purposes|use) only
copyright copyright copyright (?:c )?(?:[0-9]{4} )+(?:by )?[^ ]+
open-source source (?:released|available|licensed) (?:as|under an) open source(?: licen[sc]e)?
license-file file see (?:the )?(?:accompanying )?licen[sc]e(?: txt| md)? file(?: for (?:more )?(?:details|information))?
"""

SIGNATURES = (TAGS, NAMED, FAMILIES)
