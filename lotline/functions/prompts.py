"""Templates and column expressions for building LLM prompts with retrieved listings as context."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, format_string, lit, when

# Templates for the answer job: one retrieved chunk, the prompt, and the fallback answers for a question
# without hits ("no data found" and "no matching data found").
CONTEXT_BLOCK = (
    "\n[Document {rank}]\nSource: {source}\nLocation: {location}\nPrice: {price}\nArea: {area}\n"
    "\nContent:\n{chunk_text}\n"
)
PROMPT_TEMPLATE = (
    "Câu hỏi:\n{question}\n\n--- DỮ LIỆU ---\n{context}\n----------------\n\nTrả lời:\n"
)
NO_DATA = "Không tìm thấy dữ liệu"
NO_MATCHING_DATA = "Không tìm thấy dữ liệu phù hợp"

# Instructs the model to give an itemised answer based only on the listings, with price, area and location for each,
# to recommend one if several match, and to say so if none do.
ADVISER_INSTRUCTIONS = (
    "Hãy tư vấn cho người mua nhà, dựa hoàn toàn vào các tin đăng trong phần DỮ LIỆU; đừng tự thêm thông tin.\n"
    "Viết mỗi tin phù hợp thành một mục riêng, ghi đủ giá, diện tích và vị trí.\n"
    "Khi có từ hai tin trở lên, hãy đối chiếu chúng rồi chỉ ra tin đáng chọn nhất.\n"
    "Khi không tin nào đáp ứng câu hỏi, hãy nói thẳng là chưa có tin phù hợp.\n"
)
ADVISER_PROMPT = f"{ADVISER_INSTRUCTIONS}\n{PROMPT_TEMPLATE}"


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute each value for its ``{name}`` placeholder. Placeholders inside the values are not expanded."""
    parts = re.split(r"\{(" + "|".join(map(re.escape, values)) + r")\}", template)
    if missing := set(values) - set(parts[1::2]):
        raise ValueError(f"The template has no place for: {', '.join(sorted(missing))}")
    return concat(
        *(values[part] if index % 2 else lit(part) for index, part in enumerate(parts))
    )


def context_block() -> Column:
    """Format a hit with its rank and metadata. Nulls render as ``None``, and prices avoid scientific notation."""
    fields = {
        name: col(name).cast("string")
        for name in ("rank", "source", "location", "area", "chunk_text")
    }
    fields["price"] = when(col("price").isNotNull(), format_string("%.1f", "price"))
    return fill_template(
        CONTEXT_BLOCK,
        {name: coalesce(text, lit("None")) for name, text in fields.items()},
    )


def prompt_text(template: str, question: Column, context: Column) -> Column:
    """Build the complete prompt, or return null if the context is null."""
    return fill_template(
        template, {"question": coalesce(question, lit("")), "context": context}
    )
