-- An expression: the pattern of white space at either end of a text.
'^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$'
