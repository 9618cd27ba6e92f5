list_transform(string_split(translate(point_text, '()', ''), ','), lambda field: $number)
