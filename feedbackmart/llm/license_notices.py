"""Default license names and notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """A single sentence from a license notice, used as a match template.

    Closely related licenses match each other's notices, so the label applies only if the matched
    block contains every word in ``marks`` and no word in ``unless``.
    """

    label: str
    marks: str
    text: str
    unless: str = ""


# License names detected by exact phrase match, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {} Public License as published by the Free Software Foundation"
)
_CREATIVE_COMMONS_NOTICE = "This work is licensed under a Creative Commons {} License"

# Standard notice boilerplate for common licenses.
TEMPLATES = (
    NoticeTemplate("agpl", "affero", _GNU_NOTICE.format("Affero General")),
    NoticeTemplate("all-rights-reserved", "reserved", "All rights reserved"),
    NoticeTemplate(
        "apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0"
    ),
    NoticeTemplate(
        "bsd",
        "redistribution binary",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    NoticeTemplate(
        "cc-by", "attribution", _CREATIVE_COMMONS_NOTICE.format("Attribution")
    ),
    NoticeTemplate(
        "cc-by-nc", "noncommercial", _CREATIVE_COMMONS_NOTICE.format("NonCommercial")
    ),
    NoticeTemplate("cc-by-nc", "nc", "Licensed under CC BY-NC"),
    NoticeTemplate(
        "cc-by-nd", "noderivatives", _CREATIVE_COMMONS_NOTICE.format("NoDerivatives")
    ),
    NoticeTemplate("cc-by-nd", "nd", "Licensed under CC BY-ND"),
    NoticeTemplate(
        "cc-by-sa", "sharealike", _CREATIVE_COMMONS_NOTICE.format("ShareAlike")
    ),
    NoticeTemplate("cc-by-sa", "sa", "Licensed under CC BY-SA"),
    NoticeTemplate(
        "cc0", "waived", "has waived all copyright and related or neighboring rights to"
    ),
    NoticeTemplate("gpl", "gnu", _GNU_NOTICE.format("General"), unless="affero lesser"),
    NoticeTemplate(
        "gpl-2.0", "gnu 2", "under the GNU General Public License, version 2", "lesser"
    ),
    NoticeTemplate(
        "gpl-3.0",
        "gnu 3",
        "under the GNU General Public License, version 3",
        "affero lesser",
    ),
    NoticeTemplate(
        "isc",
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    NoticeTemplate("lgpl", "lesser", _GNU_NOTICE.format("Lesser General")),
    NoticeTemplate(
        "mit",
        "charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    NoticeTemplate(
        "mpl-2.0",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    NoticeTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
)
