"""Templates for common license names and notices.

Syntax: ``[...]`` is optional, ``(a|b)`` lists alternatives, and ``{name:n}`` is a wildcard that
matches one to n words. All other words are required. Matching ignores case and punctuation.
"""

# Names that identify a license family.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of
    the GNU %s Public License as published by the Free Software Foundation"""
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution (ShareAlike|Share Alike)",
    "by-nd": "Attribution (NoDerivatives|NoDerivs)",
    "by-nc": "Attribution (NonCommercial|Non Commercial)",
    "by-nc-sa": "Attribution (NonCommercial|Non Commercial) (ShareAlike|Share Alike)",
    "by-nc-nd": "Attribution (NonCommercial|Non Commercial) (NoDerivatives|NoDerivs)",
}

# Notices that identify a specific license, labelled with SPDX identifiers where available.
LICENSE_NOTICES = (
    ("all-rights-reserved", "[Copyright {holder:12}] All rights reserved"),
    (
        "apache-2.0",
        """[Licensed under the] Apache (License|Licence), (Version 2.0|v2.0|2.0) [the "License"; you
        may not use this {work:2} except in compliance with the License]""",
    ),
    ("cc0-1.0", "(CC0|Creative Commons Zero) (1.0|v1.0) [Universal]"),
    *(
        (
            f"cc-{terms}-{version}",
            f"[Licensed under] (CC {terms}|Creative Commons {name}) {version}",
        )
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
    *(
        (
            label,
            f"""({_GNU_NOTICE % variant} [either]
            |[(Licensed|Released|Distributed) under the] GNU {variant} Public (License|Licence))
            (version {version}|v{version})""",
        )
        for label, variant, version in (
            ("agpl-3.0", "Affero General", "3"),
            ("gpl-2.0", "General", "2"),
            ("gpl-3.0", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3.0", "Lesser General", "3"),
        )
    ),
    (
        "mit-notice",
        "(Licensed|Released|Distributed) under [the terms of] the MIT (License|Licence)",
    ),
    (
        "mpl-2.0",
        """[This Source Code Form is subject to the terms of the] Mozilla Public License,
        [(v.|Version)] 2.0""",
    ),
)

# Label suffix for partial matches, where a license's opening appears without its full text.
FRAGMENT = "-fragment"

# Published texts of short licenses, each split into its opening and remaining clauses.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met:"""
_BSD_CONDITIONS = """[{bullet:1}] Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.
    [{bullet:1}] Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """[{bullet:1}] Neither the name of {holder:12} nor the names of [its]
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by {holder:12} "as is" and any (express|expressed) or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall {holder:12} be liable for any
    direct, indirect, incidental, special, exemplary, or consequential damages, including, but not
    limited to, procurement of substitute goods or services; loss of use, data, or profits; or
    business interruption, however caused and on any theory of liability, whether in contract,
    strict liability, or tort, including negligence or otherwise, arising in any way out of the use
    of this software, even if advised of the possibility of such damage."""
_ISC_GRANT = """Permission to use, copy, modify, and [or] distribute this software for any purpose
    with or without fee is hereby granted,"""
_ISC_TERMS = """provided that the above copyright notice and this permission notice appear in all
    copies. The software is provided "as is" and {holder:8} (disclaims|disclaim) all warranties with
    regard to this software including all implied warranties of merchantability and fitness. In no
    event shall {holder:8} be liable for any special, direct, indirect, or consequential damages or
    any damages whatsoever resulting from loss of use, data or profits, whether in an action of
    contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
    this {work:3} and associated documentation files, the {name:2}, to deal in the {name:2} without
    restriction,"""
_MIT_TERMS = """including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the {name:2}, and to permit persons to whom the
    {name:2} (is|are) furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice [including the next paragraph] shall be included in all copies
    or substantial portions of the {name:1}."""
_MIT_DISCLAIMER = """The {name:2} (is|are) provided "as is", without warranty of any kind, express
    or implied, including but not limited to the warranties of merchantability, fitness for a
    particular purpose and (noninfringement|non-infringement). In no event shall {holder:12} be
    liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the {name:2} or the use or other dealings
    in the {name:1}."""
_UNLICENSE_DEDICATION = (
    "This is free and unencumbered {work:2} released into the public domain."
)
_UNLICENSE_TERMS = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute
    this software, either in source code form or as a compiled binary, for any purpose, commercial
    or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
    or authors of this software dedicate any and all copyright interest in the software to the
    public domain. We make this dedication for the benefit of the public at large and to the
    detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright
    law."""

# Full license texts, which match only if all required words are present and none are inserted.
LICENSE_TEXTS = (
    ("bsd-2-clause", f"{_BSD_GRANT} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"{_BSD_GRANT} {_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    ("isc", f"{_ISC_GRANT} {_ISC_TERMS}"),
    ("mit-text", f"{_MIT_GRANT} {_MIT_TERMS} {_MIT_DISCLAIMER}"),
    ("unlicense", f"{_UNLICENSE_DEDICATION} {_UNLICENSE_TERMS} {_MIT_DISCLAIMER}"),
    (f"bsd{FRAGMENT}", _BSD_GRANT),
    (f"isc{FRAGMENT}", _ISC_GRANT),
    (f"mit{FRAGMENT}", _MIT_GRANT),
    (f"unlicense{FRAGMENT}", _UNLICENSE_DEDICATION),
)

TEMPLATES = (*LICENSE_NAMES, *LICENSE_NOTICES, *LICENSE_TEXTS)
