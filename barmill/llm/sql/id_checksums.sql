-- CRC-32 of each id as text, bit by bit. 3988292384 is its reflected polynomial.
SELECT doc_id, xor(4294967295, list_reduce(
    flatten(list_transform(string_split(doc_id::VARCHAR, ''), lambda c: list_transform(range(8), lambda i: (ascii(c) >> i) & 1))),
    lambda state, b: xor(state >> 1, xor(state & 1, b) * 3988292384),
    4294967295
)) AS checksum
FROM documents
