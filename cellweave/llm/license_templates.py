"""Templates for detecting common licences by their names, notices and grants."""

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern in ``template_automata`` markup, with its licence label and evidence type."""

    label: str
    evidence: str
    markup: str


# Confidence that a text is under the matched licence, by evidence type.
CONFIDENCE = {"name": 0.5, "notice": 0.9, "grant": 1.0}

_LICENSED_UNDER = """<<var;match=licensed|licenced|released|distributed|published|available>> under
    <<beginOptional>> the terms of <<endOptional>> <<beginOptional>> <<var;match=the|a>>
    <<endOptional>>"""
_LICENSE = "<<var;match=license|licence>>"
_ATTRIBUTION = "<<var;match=CC BY|Creative Commons Attribution>>"
_NON_COMMERCIAL = "<<var;match=NC|NonCommercial|Non Commercial>>"
_FREE_SOFTWARE = """is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} Public License <<beginOptional>> version <<var;name=version;words=1-2>>
    <<endOptional>> as published by the Free Software Foundation"""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: <<var;name=bullet;words=0-1>>
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. <<var;name=bullet;words=0-1>> Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in
    the documentation and/or other materials provided with the distribution."""
_SPDX_IDENTIFIERS = (
    "AGPL",
    "Apache",
    "BSD",
    "CC0",
    "GPL",
    "ISC",
    "LGPL",
    "MIT",
    "MPL",
    "Unlicense",
)

TEMPLATES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
    *(
        Template(x.lower(), "notice", f"SPDX-License-Identifier: {x}")
        for x in _SPDX_IDENTIFIERS
    ),
    Template(
        "gpl",
        "notice",
        f"{_LICENSED_UNDER} <<var;match=GNU General Public|GNU GPL|GPL|GPLv2|GPLv3>>",
    ),
    Template(
        "lgpl",
        "notice",
        f"{_LICENSED_UNDER} GNU <<var;match=Lesser|Library>> General Public",
    ),
    Template(
        "agpl", "notice", f"{_LICENSED_UNDER} GNU Affero General Public {_LICENSE}"
    ),
    Template(
        "apache",
        "notice",
        f"{_LICENSED_UNDER} Apache <<var;name=version;words=0-2>> {_LICENSE}",
    ),
    Template("mit", "notice", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "bsd",
        "notice",
        f"{_LICENSED_UNDER} <<var;words=0-2>> BSD <<var;words=0-2>> {_LICENSE}",
    ),
    Template("cc-by", "notice", f"{_LICENSED_UNDER} {_ATTRIBUTION}"),
    Template(
        "cc-by-nc", "notice", f"{_LICENSED_UNDER} {_ATTRIBUTION} {_NON_COMMERCIAL}"
    ),
    Template(
        "cc-by-sa",
        "notice",
        f"""{_LICENSED_UNDER} {_ATTRIBUTION} <<beginOptional>> {_NON_COMMERCIAL} <<endOptional>>
        <<var;match=SA|ShareAlike|Share Alike>>""",
    ),
    Template(
        "cc-by-nd",
        "notice",
        f"""{_LICENSED_UNDER} {_ATTRIBUTION} <<beginOptional>> {_NON_COMMERCIAL} <<endOptional>>
        <<var;match=ND|NoDerivatives|NoDerivs|No Derivatives>>""",
    ),
    Template(
        "cc0", "notice", f"{_LICENSED_UNDER} <<var;match=CC0|Creative Commons Zero>>"
    ),
    Template(
        "all-rights-reserved",
        "notice",
        """<<beginOptional>> Copyright <<var;name=holder;words=1-12>> <<endOptional>>
        All rights reserved.""",
    ),
    Template("gpl", "grant", _FREE_SOFTWARE.format("General")),
    Template(
        "lgpl", "grant", _FREE_SOFTWARE.format("<<var;match=Lesser|Library>> General")
    ),
    Template("agpl", "grant", _FREE_SOFTWARE.format("Affero General")),
    Template(
        "apache",
        "grant",
        """under the Apache License, Version 2.0 (the "License"); you may not use
        <<var;name=work;words=1-4>> except in compliance with the License.
        <<beginOptional>> You may obtain a copy of the License at <<endOptional>>""",
    ),
    Template(
        "mit",
        "grant",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=work;words=1-12>> to deal in the <<var;match=Software|Materials>> without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the <<var;match=Software|Materials>>, and to
        permit persons to whom the <<var;match=Software is|Materials are>> furnished to do so
        <<beginOptional>>, subject to the following conditions: <<endOptional>>""",
    ),
    Template("bsd", "grant", _BSD_CLAUSES),
    Template(
        "bsd-3-clause",
        "grant",
        f"""{_BSD_CLAUSES} <<var;name=bullet;words=0-1>> Neither the name of
        <<var;name=holder;words=1-12>> nor the names of <<var;match=its|their|the>> contributors
        may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    ),
    Template(
        "isc",
        "grant",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mpl",
        "grant",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        <<var;match=v|version>> 2.0.""",
    ),
    Template(
        "unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
    ),
)
