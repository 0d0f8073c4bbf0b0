nullif(lower(nfc_normalize({{trimmed($1)}})), '')
