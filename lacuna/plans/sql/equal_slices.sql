-- The caller's sliced(extent_start, extent_end, slice_count), one row per slice.
WITH widths AS (
    SELECT *, epoch_us(extent_end) - epoch_us(extent_start) AS length_us, length_us // slice_count AS whole,
        whole + (2 * (length_us % slice_count) + whole % 2 > slice_count)::INT AS width,
        unnest(range(slice_count))::INT AS slice_no
    FROM sliced
)
SELECT *, extent_start + to_microseconds(slice_no * width) AS slice_start,
    if(slice_no = slice_count - 1, extent_end, slice_start + to_microseconds(width)) AS slice_end
FROM widths
