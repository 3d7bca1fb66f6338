"""Wording of common licence notices, which the licence scan looks for.

``PHRASES`` count wherever they stand.  A notice of ``NOTICES`` has a key phrase
that must be there word for word, and a passage around it that may differ a
little, since people fill in names or drop half a sentence.  Words are compared
without case and punctuation.
"""

# Phrase -> label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, key phrase, passage that holds it)
NOTICES = (
    ("mit", "mit license", "released under the MIT License"),
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache-2.0", "apache license version 2 0", "licensed under the Apache License, Version 2.0"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "with or without fee is hereby granted",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("gpl-2.0", "general public license version 2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "general public license version 3", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "lesser general public license", "under the terms of the GNU Lesser General Public License"),
    ("agpl", "affero general public license", "under the terms of the GNU Affero General Public License"),
    ("cc-by-sa", "cc by sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "cc by nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "cc by nd", "licensed under CC BY-ND 4.0"),
    ("cc0", "cc0 1 0 universal", "released under CC0 1.0 Universal, public domain dedication"),
    ("unlicense", "free and unencumbered software", "This is free and unencumbered software released into the public domain"),
)
